"""Export and import the star schema as delimited text, for exchange with other tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.concurrency import map_concurrently
from carbontally.feeds import FEEDS, Feed, header_name
from carbontally.functions.calendar import date_key_to_month_key
from carbontally.operators.joins import union_all
from carbontally.operators.ranking import first_per_key
from carbontally.session import SMALL_SPLIT_CONF, with_default_conf
from carbontally.sources.delimited import (
    QUOTED_CSV_OPTIONS,
    DelimitedFiles,
    create_line_reader,
)
from carbontally.sources.table import FileFormat, Table
from carbontally.sources.warehouse import STAR_SCHEMAS, Warehouse

# Preserve leading and trailing whitespace, which the CSV writer trims by default, and write nulls as empty fields.
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
}

# Limit file size: compressed and multiline files are not splittable, so each is read by a single task.
_ROWS_PER_FILE = 500_000

# No report uses these columns, so imported tables may omit them.
_OPTIONAL_COLUMNS = ("nom_personnel", "prenom_personnel")


def _separator(table_name: str) -> str:
    return ";" if table_name == "personnel" else ","


def text_format(table_name: str, compression: str = "none") -> FileFormat:
    """Return a UTF-8 CSV format with a header that round-trips the table's values losslessly."""
    options = {
        **QUOTED_CSV_OPTIONS,
        "multiLine": True,
        "sep": _separator(table_name),
        "lineSep": "\n",
    }
    write_options = {
        **_LOSSLESS_WRITE_OPTIONS,
        "compression": compression,
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    return FileFormat("csv", options, write_options)


def read_exported_table(spark: SparkSession, export_dir: str, table_name: str) -> Table:
    """Return an exported table, configured with its declared schema."""
    return Table(
        spark,
        f"{export_dir}/{table_name}",
        STAR_SCHEMAS[table_name],
        files=text_format(table_name),
    )


def export_warehouse(warehouse: Warehouse, export_dir: str) -> dict[str, DataFrame]:
    """Export each star schema table to its own folder, overwriting any previous export, and read it back."""

    def export_table(name: str) -> tuple[str, DataFrame]:
        return name, read_exported_table(warehouse.spark, export_dir, name).replace(
            warehouse.view(name), rebalance=False
        )

    with with_default_conf(warehouse.spark, SMALL_SPLIT_CONF):
        return dict(map_concurrently(warehouse.spark, export_table, STAR_SCHEMAS))


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's row count, null count, total string length and emissions, to reconcile a transfer."""

    def compute_table_totals(name: str, df: DataFrame) -> DataFrame:
        null_count_exprs = [f"count_if({column} IS NULL)" for column in df.columns]
        length_exprs = [
            f"nvl(sum(length({column})), 0)"
            for column, dtype in df.dtypes
            if dtype == "string"
        ]
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{' + '.join(null_count_exprs)} AS null_values",
            f"{' + '.join(length_exprs)} AS text_length",
            f"{'nvl(sum(ges), 0)' if 'ges' in df.columns else 'double(NULL)'} AS ges",
        )

    return union_all(compute_table_totals(name, df) for name, df in tables.items())


def _read_text_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a delimited table, accepting any column order and header case, and deduplicate it by key."""
    files = DelimitedFiles(create_line_reader(spark).load(path), _separator(table_name))
    column_types = dict(field.split() for field in STAR_SCHEMAS[table_name].split(","))
    header_sets = [
        set(row.names) for row in files.headers.select("names").distinct().collect()
    ]
    header_by_column = {
        column: (
            column.upper()
            if all(column.upper() in headers for headers in header_sets)
            else header_name(column)
        )
        for column in column_types
    }
    required_headers = {
        header
        for column, header in header_by_column.items()
        if column not in _OPTIONAL_COLUMNS
    }
    if missing := sorted(
        set().union(*(required_headers - headers for headers in header_sets))
    ):
        raise ValueError(f"{path} lacks the columns {missing}.")
    df = files.rows(header_by_column).select(
        *(F.col(column).cast(dtype) for column, dtype in column_types.items())
    )
    key_column, *value_columns = df.columns
    df = df.filter(
        f"{key_column} IS NOT NULL"
        + (" AND ges IS NOT NULL" if "ges" in value_columns else "")
    )
    is_fact_table = any(table_name == feed.fact_table for feed in FEEDS)
    return (
        df.distinct()
        if is_fact_table
        else first_per_key(df, [key_column], value_columns)
    )


def import_text_warehouse(
    paths: Mapping[str, str], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the star schema from delimited text, given a file or folder path for each of the six tables.

    Text files do not enforce unique keys, so dates, ids and facts are deduplicated to keep them from
    inflating report totals. Dimension rows with null emissions are dropped. Returns the stored
    tables by name.
    """
    spark = warehouse.spark

    def import_feed(feed: Feed) -> None:
        facts_df = source_dfs[feed.fact_table].withColumn(
            "keymonth", date_key_to_month_key(F.col("keydate"))
        )
        stored_facts_df = warehouse.facts[feed].replace(facts_df, rebalance=False)
        first_month_df = stored_facts_df.groupBy(feed.id).agg(
            F.min("keymonth").alias("keymonth")
        )
        dimension_df = (
            source_dfs[feed.dimension_table]
            .join(first_month_df, feed.id, "left")
            .fillna({"keymonth": 0})
        )
        warehouse.dimension[feed].replace(
            dimension_df.selectExpr("*", "date(NULL) AS file_date"), rebalance=False
        )

    def import_table(table: Table) -> None:
        table.replace(source_dfs[table.name], rebalance=False)

    with with_default_conf(spark, SMALL_SPLIT_CONF):
        source_dfs = {
            name: _read_text_table(spark, paths[name], name) for name in STAR_SCHEMAS
        }
        map_concurrently(spark, import_feed, FEEDS)
        map_concurrently(spark, import_table, (warehouse.dates, warehouse.personnel))
    return {name: warehouse.view(name) for name in STAR_SCHEMAS}
