"""Reader for the inbox, a landing directory of unvalidated files in the office layout.

Files are read line by line so that invalid lines can be returned verbatim. Lines are split
on every ``;``, with no quote handling or trimming.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.feeds import FILE_KEY, Feed, header_name
from carbontally.operators.joins import broadcast_if_small, create_empty_df
from carbontally.outcomes import NO_TIME_COLUMN, TOO_MANY_FIELDS
from carbontally.sources.delimited import (
    SEPARATOR,
    create_file_list_df,
    with_line_positions,
)
from carbontally.sources.filesystem import glob
from carbontally.sources.office_files import FEED_FILE_OPTIONS, OfficeTree
from carbontally.sources.scratch import stage

_FILE_COLUMNS = ("file_path", "feed", *FILE_KEY)


@dataclass(frozen=True)
class Delivery:
    """A snapshot of delivered files, unaffected by files that arrive or change later."""

    files: DataFrame
    _headers: DataFrame
    _lines: DataFrame

    @classmethod
    def of_lines(
        cls, lines: DataFrame, tree: OfficeTree, listing: DataFrame | None = None
    ) -> "Delivery":
        """Build a snapshot from :func:`with_line_positions` of complete files. ``listing`` also covers empty files."""
        # Partition by file prefix so that reading one feed does not scan the other feed's lines.
        prefix = F.regexp_extract(F.substring_index("uri", "/", -1), "(.*)_", 1)
        lines = stage(lines.withColumn("file_prefix", prefix), "file_prefix")
        first_splits = lines.filter("position.split = 0")
        first_lines = first_splits.groupBy("uri").agg(
            F.min(F.struct("position", "line_text")).alias("header")
        )
        headers = stage(tree.identify(first_lines))
        files = headers if listing is None else tree.identify(listing)
        return cls(files.select(*_FILE_COLUMNS), headers, lines)

    def inventory(self) -> DataFrame:
        """Return the feed files with their ``data_lines`` counts."""
        counts = (
            self._data_lines(self._headers)
            .groupBy("file_path")
            .agg(F.count("*").alias("data_lines"))
        )
        return self.files.join(counts, "file_path", "left").fillna({"data_lines": 0})

    def records(self, feed: Feed) -> DataFrame:
        """Parse a feed's data lines using each file's own header, adding source metadata and a ``defect`` column."""
        header_names = F.split("header.line_text", SEPARATOR)
        expected_names = F.lit([header_name(name) for name in feed.fields])
        field_indices = F.transform(
            expected_names,
            lambda name: F.array_position(header_names, name).cast("int") - 1,
        )
        headers = self._headers.filter(F.col("feed") == feed.name)
        fields = (
            F.expr(f"nullif(get(fields, places[{index}]), '') AS {name}")
            for index, name in enumerate(feed.fields)
        )
        has_extra_fields = F.size("fields") > F.col("width")
        is_time_column_missing = F.col("places")[feed.fields.index(feed.time)] < 0
        defect = F.when(is_time_column_missing, NO_TIME_COLUMN).when(
            has_extra_fields, TOO_MANY_FIELDS
        )
        return (
            self._data_lines(
                headers.withColumns(
                    {"width": F.size(header_names), "places": field_indices}
                )
            )
            .filter(F.col("file_prefix") == feed.file_prefix)
            .withColumn("fields", F.split("line_text", SEPARATOR))
            .select(
                *fields,
                *FILE_KEY,
                "file_path",
                "line_text",
                has_extra_fields.alias("overlong"),
                defect.alias("defect"),
            )
        )

    def parsed(self, feed: Feed) -> DataFrame:
        """Return a feed's :meth:`records` in the load's input schema, staged because the load reads them repeatedly."""
        return stage(self.records(feed).select(*feed.fields, *FILE_KEY, "defect"))

    def scan(self, feed: Feed) -> DataFrame:
        """Return a feed's records in its raw table schema, dropping those with more fields than their header."""
        return self.records(feed).filter("NOT overlong").select(*feed.fields, *FILE_KEY)

    def _data_lines(self, headers: DataFrame) -> DataFrame:
        lines = self._lines.filter("line_text != ''").join(
            broadcast_if_small(headers), "uri"
        )
        return lines.filter("position != header.position")


def read_inbox(spark: SparkSession, inbox: str | OfficeTree) -> Delivery:
    """Read the feed files in an inbox. Unrecognised files are ignored, and an empty inbox is not an error."""
    tree = OfficeTree.at(inbox)
    folders = glob(spark, tree.root, tree.folder_pattern())
    if not folders:
        empty_df = create_empty_df(
            spark,
            "uri string, position struct<split: bigint, row: bigint>, line_text string",
        )
        return Delivery.of_lines(empty_df, tree)
    text = spark.read.options(**FEED_FILE_OPTIONS).text(folders)
    return Delivery.of_lines(
        with_line_positions(text), tree, create_file_list_df(spark, text.inputFiles())
    )
