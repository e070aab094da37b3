"""Shared DataFrame helpers for joining results back to input rows, checkpointing and bounded sampling."""

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from carbontally.llm.columns import uniform, text_or_empty
from carbontally.session import with_default_conf
from carbontally.sources.scratch import stage


def row_key() -> dict[str, Column]:
    """Return a composite key that identifies rows without carrying their text, even with null or duplicate ids."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64(text_or_empty())}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, group_id_col: str) -> GroupedData:
    """Group by an integer id, assigning similarly sized groups round-robin. Hashing would double some tasks' load."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), F.col(group_id_col)
    ).groupBy(group_id_col)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each write deletes its shuffle files on completion instead of at garbage collection."""
    return with_default_conf(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder under :func:`eager_shuffle_cleanup`."""
    with eager_shuffle_cleanup(df.sparkSession):
        return stage(df)


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column with that name."""
    temp_col = _unique_column_name(df, "_record")
    extended_df = df.withColumn(temp_col, struct_col)
    fields = extended_df.schema[temp_col].dataType.names
    return extended_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def pack_row(df: DataFrame, without_text: bool = False) -> Column:
    """Pack all columns into a ``row`` struct, so any column name is safe in Python UDFs and beside temporary columns."""
    row = (
        F.struct("*").withField("text", F.lit(None)) if without_text else F.struct("*")
    )
    return row.cast(df.schema.toNullable()).alias("row")


def unpack_row(df: DataFrame) -> DataFrame:
    """Expand the ``row`` struct from :func:`pack_row` into columns. Other columns are added or replace same-named fields."""
    row = F.col("row")
    for name in df.drop("row").columns:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join a checkpointed ``lookup_df`` to ``df`` on null-safe keys. ``df`` may have arbitrary column names.

    ``keys`` maps each key column of ``lookup_df`` to its expression on ``df``. Non-key lookup columns replace
    columns with the same name. Neither side is transformed between its shuffle and the join, so adaptive
    query execution can split a skewed key across tasks, or broadcast the lookup side if it is small.
    """
    key_col = _unique_column_name(df, "_key")
    lookup_col = _unique_column_name(df, "_facts")
    conditions = [
        F.col(key_col)[key].eqNullSafe(F.col(lookup_col)[key]) for key in keys
    ]
    joined_df = df.withColumn(key_col, F.struct(*alias_columns(keys))).join(
        lookup_df.select(F.struct("*").alias(lookup_col)), conditions, how
    )
    return joined_df.withColumns(
        {
            name: F.col(lookup_col)[name]
            for name in lookup_df.columns
            if name not in keys
        }
    ).drop(key_col, lookup_col)


def hint_shuffle_hash(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffled hash join for a lookup table that grows with the corpus, so texts are streamed without a sort."""
    return lookup_df.hint("shuffle_hash")


def null_safe_anti_join(
    df: DataFrame, excluded_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return the rows whose key is not in ``excluded_df``, matching keys as in :func:`null_safe_join`."""
    return null_safe_join(
        df, hint_shuffle_hash(excluded_df.select(*keys)), keys, "left_anti"
    )


def sample_by_hash(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` distinct training rows with the lowest key hashes, regardless of partitioning."""
    uniform_hash = uniform(*keys)
    # Filter first so that each partition does not send its own top N rows to the task that applies the limit.
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(uniform_hash < fraction)
        .distinct()
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
