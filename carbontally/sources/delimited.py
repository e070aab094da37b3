"""Reader for delimited text files with differing headers and multiline quoted values.

Spark's CSV source applies one schema to all files, and cannot split a file across tasks in multiline mode.
Files are therefore read as lines, which is always splittable, and only those with a line break inside
quotes are re-read record by record.

Quoting follows RFC 4180. An empty field is null and ``""`` is the empty string. Blank lines are skipped.
"""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from carbontally.feeds import header_name
from carbontally.operators.joins import broadcast_if_small
from carbontally.outcomes import NO_TIME_COLUMN, TOO_MANY_FIELDS
from carbontally.sources.filesystem import escape_glob
from carbontally.sources.scratch import stage

SEPARATOR = ";"

# The same quoting rules, as options for Spark's CSV source. It only distinguishes null from the empty
# string when the null marker is non-empty, so a sentinel with Unicode non-characters is used.
QUOTED_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "\ufdd0null\ufdd0",
}

_QUOTED_FIELD_PATTERN = '(?:"[^"]*+")++'

# Maximum size of a file that a task reads into memory whole. Larger files use a line sort, which can spill to disk.
WHOLE_FILE_BYTES = 64 * 1024 * 1024


def create_line_reader(spark: SparkSession) -> DataFrameReader:
    """Create a text reader that splits on line feeds only, preserving carriage returns inside values."""
    return spark.read.format("text").option("lineSep", "\n")


def create_file_list_df(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one ``uri`` row per file, so that paths are parsed per file rather than per line."""
    return spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))


def with_line_positions(text: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``uri``, ``position`` and ``line_text`` from a text scan. Positions increase within a file, across splits."""
    split_offset = F.col("_metadata.file_block_start")
    row_id = F.monotonically_increasing_id()
    position = F.struct(split_offset.alias("split"), row_id.alias("row")).alias(
        "position"
    )
    return text.select(
        F.col("_metadata.file_path").alias("uri"),
        position,
        F.col("value").alias("line_text"),
        *extra_columns,
    )


def _reread_files(
    spark: SparkSession, uris: Sequence[str], whole: bool = False
) -> DataFrame:
    return create_line_reader(spark).load(
        [escape_glob(unquote(uri)) for uri in uris], wholetext=whole
    )


def _record() -> Column:
    line = F.col("line_text")
    return F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(line)


def _has_unclosed_quote(line: Column, separator: str) -> Column:
    """Check whether a line's last field has an unclosed quote. Quotes inside an unquoted field are literal."""
    complete_field_pattern = (
        f'(?:{_QUOTED_FIELD_PATTERN})?+(?!")[^{separator}]*+{separator}'
    )
    return line.contains('"') & line.rlike(
        rf'\A(?:{complete_field_pattern})*+(?:{_QUOTED_FIELD_PATTERN})?+"[^"]*+\z'
    )


def _fields(record: Column, separator: str) -> Column:
    field_pattern = F.lit(f"({_QUOTED_FIELD_PATTERN}|[^{separator}]*+){separator}")
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), field_pattern, 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, separator)
    )


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).when(field != "", field)


def _with_fields(lines: DataFrame, separator: str) -> DataFrame:
    """Add the ``fields`` array read by :func:`_get_field_value`. Only lines containing a quote are unquoted."""
    line = F.col("line_text")
    unquoted = F.when(
        line.contains('"'), F.transform(_fields(line, separator), _unquote_field)
    )
    return lines.withColumns(
        {
            "quoted": line.contains('"'),
            "fields": unquoted.otherwise(F.split(line, separator)),
        }
    )


def _get_field_value(index: Column | int) -> Column:
    field = F.get("fields", index)
    return F.when(F.col("quoted") | (field != ""), field)


def _fits_in_memory(uri: str, size: int) -> bool:
    """Check whether a file can be read whole. Compressed files are excluded, as their uncompressed size is unknown."""
    return uri.lower().endswith((".txt", ".csv")) and size <= WHOLE_FILE_BYTES


def _split_files_into_records(files: DataFrame, separator: str) -> DataFrame:
    """Split whole files into records without a shuffle. An unclosed quote extends to the end of its file."""
    field_pattern = (
        rf'(?:{_QUOTED_FIELD_PATTERN})?+(?:"[^"]*?(?=\n?\z)|[^{separator}\n]*+)'
    )
    records = F.regexp_extract_all(
        "value",
        F.lit(rf"(?:\A\uFEFF)?+({field_pattern}(?:{separator}{field_pattern})*+)\n?"),
        1,
    )
    return files.select(
        F.col("_metadata.file_path").alias("uri"), F.explode(records).alias("line_text")
    )


def _merge_multiline_records(lines: DataFrame, separator: str) -> DataFrame:
    """Reassemble multiline records from their lines. Each file is processed by a single task.

    Each line either resets the in-quotes state to a fixed value, preserves it or toggles it. The state at the
    end of a line can therefore be derived from the last reset and the number of toggles since.
    """
    line = F.col("line_text")
    open_from_unquoted, open_from_quoted = (
        _has_unclosed_quote(text, separator)
        for text in (line, F.concat(F.lit('"'), line))
    )
    running_window = (
        Window.partitionBy("uri")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reset_offset = F.when(
        open_from_unquoted == open_from_quoted,
        F.col("reversals") + open_from_unquoted.cast("int"),
    )
    is_record_end = (
        F.coalesce(F.last(reset_offset, True).over(running_window), F.lit(0))
        + F.col("reversals")
    ) % 2 == 0
    return (
        lines.withColumn(
            "reversals",
            F.count_if(open_from_unquoted & ~open_from_quoted).over(running_window),
        )
        .withColumn("closed", is_record_end.cast("int"))
        .withColumn("record", F.sum("closed").over(running_window) - F.col("closed"))
        .groupBy("uri", "record")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "line_text"))).alias(
                "lines"
            )
        )
        .select("uri", F.array_join("lines.line_text", "\n").alias("line_text"))
    )


class DelimitedFiles:
    """Files scanned by :func:`create_line_reader`, each parsed with its own header. Header names are upper-cased."""

    def __init__(self, text: DataFrame, separator: str = SEPARATOR):
        self._lines = with_line_positions(text, "_metadata.file_size")
        self._separator = separator
        is_header_candidate = (F.col("position.split") == 0) & (F.trim(_record()) != "")
        is_multiline = _has_unclosed_quote(F.col("line_text"), separator)
        headers = (
            self._lines.filter(is_header_candidate | is_multiline)
            .groupBy("uri", "file_size")
            .agg(
                F.min_by(
                    _record(), F.when(is_header_candidate, F.col("position.row"))
                ).alias("header"),
                F.bool_or(is_multiline).alias("spans_lines"),
            )
        )
        header_names = F.transform(
            _fields(F.upper("header"), separator),
            lambda name: F.btrim(name, F.lit('"')),
        )
        self.headers = stage(headers.withColumn("names", header_names))

    def rows(
        self, columns: dict[str, str], time_header: str | None = None
    ) -> DataFrame:
        """Parse the records. ``columns`` maps output columns to header names, and missing fields are null.

        Each row also has its file's ``uri``, its ``line_text``, and a ``defect`` if it has more fields than the
        header or if the header lacks ``time_header``. Header lines are dropped, including repeated ones.
        """
        field_indices = F.array(
            *(
                F.array_position("names", name).cast("int") - 1
                for name in columns.values()
            )
        )
        is_time_column_missing = (
            ~F.array_contains("names", time_header) if time_header else F.lit(False)
        )
        layouts = self.headers.select(
            "uri",
            "header",
            F.make_valid_utf8("header").alias("decoded_header"),
            field_indices.alias("places"),
            F.size("names").alias("width"),
            is_time_column_missing.alias("timeless"),
        )
        defect = F.when(F.col("timeless"), NO_TIME_COLUMN).when(
            F.size("fields") > F.col("width"), TOO_MANY_FIELDS
        )
        values = (
            _get_field_value(F.col("places")[index]).alias(column)
            for index, column in enumerate(columns)
        )
        records = (
            self._records()
            .withColumn("line_text", _record())
            .join(broadcast_if_small(layouts), "uri")
            .filter(
                "trim(line_text) != '' AND line_text NOT IN (header, decoded_header)"
            )
        )
        return _with_fields(records, self._separator).select(
            *values, defect.alias("defect"), "uri", "line_text"
        )

    def _records(self) -> DataFrame:
        """Return the ``uri`` and complete ``line_text`` of every record, reassembling multiline records."""
        spark = self._lines.sparkSession
        records = self._lines.select("uri", "line_text")
        if multiline_file_sizes := dict(
            self.headers.filter("spans_lines").select("uri", "file_size").collect()
        ):
            records = records.filter(~F.col("uri").isin(list(multiline_file_sizes)))
        if small_uris := [
            uri
            for uri, size in multiline_file_sizes.items()
            if _fits_in_memory(uri, size)
        ]:
            records = records.unionByName(
                _split_files_into_records(
                    _reread_files(spark, small_uris, whole=True), self._separator
                )
            )
        if large_uris := sorted(multiline_file_sizes.keys() - small_uris):
            records = records.unionByName(
                _merge_multiline_records(
                    with_line_positions(_reread_files(spark, large_uris)),
                    self._separator,
                )
            )
        return records


def read_with_expected_columns(
    text: DataFrame, columns: Sequence[str], time_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the staged :meth:`DelimitedFiles.rows` and the file list, assuming most files have exactly ``columns``.

    A single pass parses every line with the expected schema and flags mismatches. Only files with a different
    header or a multiline value are then re-read.
    """
    header_names = {column: header_name(column) for column in columns}
    lines = (
        with_line_positions(text)
        .withColumn("line_text", _record())
        .filter("trim(line_text) != ''")
    )
    parsed = stage(
        _with_fields(lines, SEPARATOR).select(
            *(
                _get_field_value(index).alias(column)
                for index, column in enumerate(columns)
            ),
            F.when(F.size("fields") > len(columns), TOO_MANY_FIELDS).alias("defect"),
            "uri",
            F.when(F.col("position.split") == 0, F.col("position.row")).alias("row"),
            (F.col("line_text") == SEPARATOR.join(header_names.values())).alias(
                "is_header"
            ),
            _has_unclosed_quote(F.col("line_text"), SEPARATOR).alias("spans_lines"),
        ),
        compression="zstd",
    )
    has_expected_layout = F.expr(
        "min_by(is_header, row) AND NOT bool_or(spans_lines) AS as_expected"
    )
    files = stage(parsed.groupBy("uri").agg(has_expected_layout))
    rows = parsed.filter("NOT is_header").select(*columns, "defect", "uri")
    if fallback_uris := [
        file.uri for file in files.filter("as_expected IS NOT TRUE").collect()
    ]:
        fallback_rows = DelimitedFiles(
            _reread_files(text.sparkSession, fallback_uris)
        ).rows(header_names, header_names[time_column])
        rows = rows.filter(~F.col("uri").isin(fallback_uris)).unionByName(
            stage(fallback_rows.drop("line_text"), compression="zstd")
        )
    return rows, files.select("uri")
