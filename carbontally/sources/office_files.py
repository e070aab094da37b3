"""Readers for the offices' daily feed files and staff registers.

Directory layout::

    <SITE>/<SITE>_MISSION/MISSION_<yyyyMMdd>.txt
    <SITE>/<SITE>_INFORMATIQUE/MATERIEL_INFORMATIQUE_<yyyyMMdd>.txt
    <SITE>/PERSONNEL_<SITE>.txt
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.domain import OFFICE_SITES
from carbontally.feeds import FEEDS, FILE_KEY, PERSON_COLUMNS, Feed, header_name
from carbontally.functions.labels import recode
from carbontally.operators.joins import broadcast_if_small, create_empty_df
from carbontally.outcomes import BAD_DATE
from carbontally.sources.delimited import (
    DelimitedFiles,
    create_line_reader,
    read_with_expected_columns,
)
from carbontally.sources.filesystem import depth, escape_glob, exists, glob
from carbontally.sources.scratch import stage

# Reader options that exclude backups and other clearly unrelated files from a scan.
FEED_FILE_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": f"{{{','.join(feed.file_prefix for feed in FEEDS)}}}_{'[0-9]' * 8}.txt",
}

_STAFF_FIELDS = (*PERSON_COLUMNS, "fonction_personnel", "dt_naiss")


@dataclass(frozen=True)
class OfficeTree:
    """Location of the office files. ``prefix`` precedes the site name at both directory levels."""

    root: str
    prefix: str = ""

    @classmethod
    def at(cls, source: "str | OfficeTree") -> "OfficeTree":
        return source if isinstance(source, cls) else cls(str(source))

    @classmethod
    def existing(cls, spark: SparkSession, source: "str | OfficeTree") -> "OfficeTree":
        """Return the tree, raising if its root is missing so a mistyped path is not treated as a day without data."""
        tree = cls.at(source)
        if not exists(spark, tree.root):
            raise FileNotFoundError(f"The source folder {tree.root} does not exist.")
        return tree

    def folder_pattern(self, feeds: Sequence[Feed] = FEEDS) -> str:
        """Return a glob pattern, relative to the root, that matches the directories of the given feeds."""
        office_dirs = [self.prefix + site for site in OFFICE_SITES]
        feed_dirs = ",".join(
            f"{office}/{office}_{feed.folder_suffix}"
            for office in office_dirs
            for feed in feeds
        )
        return f"{{{feed_dirs}}}"

    def identify(self, files_df: DataFrame) -> DataFrame:
        """Parse ``file_path``, ``feed``, ``site`` and ``file_date`` from ``uri``, and drop unrecognized files.

        At most one file remains per feed, office and day.
        """
        feed_names = {
            f"{feed.folder_suffix}/{feed.file_prefix}": feed.name for feed in FEEDS
        }
        prefix_regex = rf"\Q{self.prefix}\E"
        site_regex = "|".join(OFFICE_SITES)
        feed_regex = "|".join(feed_names)
        path_regex = rf"\A{prefix_regex}({site_regex})/{prefix_regex}\1_({feed_regex})_((?!0000)\d{{8}})\.txt\z"
        site, feed, date_str = (
            F.regexp_extract("file_path", path_regex, group) for group in (1, 2, 3)
        )
        file_date = F.regexp_replace(date_str, "(....)(..)(..)", "$1-$2-$3").try_cast(
            "date"
        )
        return (
            files_df.withColumn(
                "file_path",
                _extract_relative_path(depth(files_df.sparkSession, self.root)),
            )
            .withColumns(
                {"feed": recode(feed, feed_names), "site": site, "file_date": file_date}
            )
            .filter("file_date IS NOT NULL")
        )


def _extract_relative_path(root_depth: int) -> Column:
    """Return the URL-decoded path of ``uri`` without its scheme, host and first ``root_depth`` directories."""
    encoded_path = F.regexp_extract(
        "uri", f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{root_depth}}}/(.*)", 1
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _format_file_name(feed: Feed, date_str: str) -> str:
    return f"{feed.file_prefix}_{date_str}.txt"


def read_feed(
    spark: SparkSession, tree: OfficeTree, feed: Feed, first_day: date, last_day: date
) -> DataFrame:
    """Read and stage one feed's records from all offices, adding ``site``, ``file_date`` and ``defect``.

    Only files dated within the inclusive range are opened. Missing offices and days are ignored.
    """
    feed_dirs = glob(spark, tree.root, tree.folder_pattern([feed]))
    if not feed_dirs:
        return create_empty_df(spark, f"{feed.raw_schema}, defect string")
    start, end = (day.isoformat().replace("-", "") for day in (first_day, last_day))
    file_glob = _format_file_name(
        feed, commonprefix([start, end]).ljust(len(start), "?")
    )
    in_range = F.col("_metadata.file_name").between(
        _format_file_name(feed, start), _format_file_name(feed, end)
    )
    lines_df = (
        create_line_reader(spark)
        .options(recursiveFileLookup=True, pathGlobFilter=file_glob)
        .load(feed_dirs)
        .filter(in_range)
    )
    records_df, files_df = read_with_expected_columns(lines_df, feed.fields, feed.time)
    return records_df.join(
        broadcast_if_small(stage(tree.identify(files_df).select("uri", *FILE_KEY))),
        "uri",
    ).drop("uri")


def _list_staff_files(spark: SparkSession, tree: OfficeTree) -> list[str]:
    staff_file_regex = re.compile(
        rf"/{re.escape(tree.prefix)}([^/]+)/PERSONNEL_\1\.txt\Z"
    )
    return list(
        filter(
            staff_file_regex.search,
            glob(spark, tree.root, f"{tree.prefix}*/PERSONNEL_*.txt"),
        )
    )


def read_staff(spark: SparkSession, tree: OfficeTree) -> DataFrame:
    """Read the staff registers of all sites, including non-office sites, with ``site`` parsed from ``file_path``.

    Extra columns are kept as raw strings in the ``further`` struct, under their lowercased names; ``ville`` is
    reserved, so it is renamed to ``ville_registre``. ``defect`` is set if a line has extra fields, which are
    ignored, or an unparseable birth date, which becomes null. Raises ``FileNotFoundError`` if no register is found.
    """
    paths = _list_staff_files(spark, tree)
    files = (
        DelimitedFiles(
            create_line_reader(spark).load([escape_glob(path) for path in paths])
        )
        if paths
        else None
    )
    header_names = (
        {
            row.col
            for row in files.headers.select(F.explode("names")).distinct().collect()
        }
        if files
        else set()
    )
    if header_name("id_personnel") not in header_names:
        raise FileNotFoundError(
            f"{tree.root} holds no staff register in folders with the prefix {tree.prefix!r}."
        )

    expected_headers = {column: header_name(column) for column in _STAFF_FIELDS}
    extra_headers = {
        f"_{index}": name
        for index, name in enumerate(
            sorted(header_names - {"", *expected_headers.values()})
        )
    }
    birth_date = F.col("dt_naiss").try_cast("date")
    path = _extract_relative_path(depth(spark, tree.root))
    columns = {
        "dt_naiss": birth_date,
        "defect": F.coalesce(
            "defect",
            F.when(birth_date.isNull() & F.col("dt_naiss").isNotNull(), BAD_DATE),
        ),
        "file_path": path,
        "site": F.regexp_extract(path, r"/PERSONNEL_([^/]+)\.txt\z", 1),
    }
    if extra_headers:
        aliases = {
            column: "ville_registre" if name == "VILLE" else name.lower()
            for column, name in extra_headers.items()
        }
        columns["further"] = F.struct(
            *(F.col(column).alias(name) for column, name in aliases.items())
        )
    return (
        files.rows(expected_headers | extra_headers)
        .withColumns(columns)
        .drop("uri", *extra_headers)
    )
