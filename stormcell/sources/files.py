"""Read raw files into DataFrames.

``file_path`` is relative to the input directory and has a leading slash. Keys are derived from
paths, so using relative paths keeps them independent of the mount point.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import let, literal, aliased_columns, with_columns
from stormcell.functions.text import matches
from stormcell.sources.filesystem import Location, list_input_files
from stormcell.sources.overlooked import arrow_file_system, list_files, read_files
from stormcell.workspace import materialize_with_metrics

logger = logging.getLogger(__name__)

BYTES_PER_TASK = 64 * 2**20
FILES_PER_TASK = 8192
# Extensions of files that Spark decompresses on read.
COMPRESSED_SUFFIXES = ("gz", "bz2", "deflate", "lz4", "snappy", "zst")
# The subset that uses Hadoop-specific formats, which PyArrow cannot decompress.
HADOOP_SUFFIXES = ("deflate", "lz4", "snappy")

_GLOB_PARTS = re.compile(r"\[[^\]]+\]|\{[^{}]*\}|.", re.DOTALL)
_GLOB_WILDCARD = re.compile(r"[*?\[{]")


def glob_regex(pattern: str) -> str:
    """Convert a glob with ``*``, ``?``, ``[a-z]`` and ``{a,b}`` to a regular expression.

    Wildcards never match a slash.
    """

    def translate(token: str) -> str:
        if token in ("*", "?"):
            return "[^/]*" if token == "*" else "[^/]"
        if len(token) == 1:
            return re.escape(token)
        if token.startswith("{"):
            return "(?:" + "|".join(map(glob_regex, token[1:-1].split(","))) + ")"
        return "(?!/)" + token.replace("[!", "[^", 1)

    return "".join(map(translate, _GLOB_PARTS.findall(pattern)))


def path_matches(pattern: str) -> str:
    """Build a SQL predicate matching ``file_path`` against a glob. Scans can prune on the glob's literal prefix."""
    prefix = _GLOB_WILDCARD.split(pattern)[0]
    return f"(startswith(file_path, {literal(prefix)}) AND {matches('file_path', glob_regex(pattern))})"


def relative_path_sql(uri: str, root: Location) -> str:
    """Build SQL for the decoded path of ``uri`` relative to ``root``. Plus signs in a URI are literal, not spaces."""
    path = f"regexp_replace({uri}, '^[^:/]+:(//[^/]*)?', '')"
    return f"substr(url_decode(replace({path}, '+', '%2B')), {len(root.absolute_path()) + 1})"


def _split_at_wildcard(pattern: str) -> tuple[str, str]:
    """Return the base directory before the first wildcard, and the pattern through that wildcard's path segment."""
    wildcard = _GLOB_WILDCARD.search(pattern)
    if wildcard is None:
        return pattern, pattern
    head = pattern[: wildcard.start()]
    tail = pattern[wildcard.start() :]
    return head.rpartition("/")[0] or ".", head + tail.partition("/")[0]


def read_whole_files(
    spark: SparkSession, path: str, column: str, min_tasks: int | None = None
) -> DataFrame:
    """Read each file under ``path`` as one row with its ``file_path`` and full text, decompressed if needed.

    If ``path`` is a glob, ``file_path`` is relative to the directory before the first wildcard. Empty and hidden
    files are included. Files are listed on the executors and read in at least ``min_tasks`` tasks.
    """
    root = Location(spark, _split_at_wildcard(path)[0])
    return _read_files_under(spark, root, path, min_tasks, is_wanted="true").toDF(
        "file_path", column
    )


def _read_files_under(
    spark: SparkSession,
    root: Location,
    path: str,
    min_tasks: int | None,
    is_wanted: str,
) -> DataFrame:
    min_tasks = min_tasks or spark.sparkContext.defaultParallelism
    start_paths = [
        match.removeprefix(root.absolute_path())
        for match in Location(spark, path).matches()
    ]
    fs_and_path = arrow_file_system(root)
    if not (fs_and_path and start_paths):
        return _repair_utf8(_read_with_spark(spark, root, path, min_tasks, is_wanted))
    paths_df, metrics = materialize_with_metrics(
        list_files(spark, *fs_and_path, start_paths).filter(is_wanted),
        "file-names",
        n_files="count(1)",
        n_for_hadoop=f"count_if({_has_suffix(HADOOP_SUFFIXES)})",
    )
    n_tasks = min_tasks * max(
        1, math.ceil(metrics["n_files"] / FILES_PER_TASK / min_tasks)
    )

    def read_with_arrow(files: DataFrame) -> DataFrame:
        return read_files(
            files.repartition(n_tasks).sortWithinPartitions("file_path"), *fs_and_path
        )

    if not metrics["n_for_hadoop"]:
        return read_with_arrow(paths_df)
    decompressed_df = _repair_utf8(
        _read_compressed_files(spark, root, path, HADOOP_SUFFIXES).filter(is_wanted)
    )
    return read_with_arrow(
        paths_df.join(decompressed_df, "file_path", "left_anti")
    ).union(decompressed_df)


def _repair_utf8(df: DataFrame) -> DataFrame:
    return with_columns(df, text="make_valid_utf8(text)")


def _has_suffix(suffixes: Sequence[str]) -> str:
    return matches("file_path", rf".*\.({'|'.join(suffixes)})")


def _read_compressed_files(
    spark: SparkSession, root: Location, path: str, suffixes: Sequence[str]
) -> DataFrame:
    """Return ``file_path`` and ``text`` for compressed files that match ``suffixes`` and are visible to Spark's reader."""
    glob_filter = "*.{" + ",".join(suffixes) + "}"
    scan = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob_filter
    )
    return scan.selectExpr(
        f"{relative_path_sql('_metadata.file_path', root)} AS file_path",
        "value AS text",
    )


def _read_with_spark(
    spark: SparkSession, root: Location, path: str, min_tasks: int, is_wanted: str
) -> DataFrame:
    """Read ``file_path`` and ``text`` with Spark, as a fallback for file systems that PyArrow cannot open.

    Spark assumes a 4 MB open cost per file when planning tasks, so small files are coalesced by their actual size.
    """

    def select_matching_files(scan: DataFrame, uri: str, *columns: str) -> DataFrame:
        return scan.selectExpr(
            f"{relative_path_sql(uri, root)} AS file_path", *columns
        ).filter(is_wanted)

    is_compressed = _has_suffix(COMPRESSED_SUFFIXES)
    scan = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    logger.warning(
        "PyArrow cannot open %s, so files and folders named like _x or .x are not read",
        path,
    )
    files = select_matching_files(scan, "_metadata.file_path", "length", "content")
    agg_exprs = aliased_columns(
        n_packed=f"count_if({is_compressed})", n_bytes="coalesce(sum(length), 0)"
    )
    n_compressed, n_bytes = files.coalesce(min_tasks).agg(*agg_exprs).first()
    uncompressed_df = files.filter(f"NOT {is_compressed}").selectExpr(
        "file_path", "string(content) AS text"
    )
    text_df = uncompressed_df.coalesce(max(min_tasks, n_bytes // BYTES_PER_TASK))
    if n_compressed:
        text_df = text_df.union(
            _read_compressed_files(spark, root, path, COMPRESSED_SUFFIXES).filter(
                is_wanted
            )
        )
    scanned_paths = files.select("file_path").coalesce(min_tasks)
    return text_df.union(
        select_matching_files(list_input_files(scan), "uri", "'' AS text").join(
            scanned_paths, "file_path", "left_anti"
        )
    )


def read_matching_lines(
    spark: SparkSession, root: str, pattern: str, column: str
) -> DataFrame:
    """Read one row per line from the files under ``root`` whose ``file_path`` matches the glob ``pattern``.

    ``line_no`` starts at 1 in each file. Only line feeds are stripped, so a byte-order mark is preserved. This
    requires reading each file whole, in a single task. Only the first wildcard is expanded up front; the tree
    under it is listed in parallel and pruned by path.
    """
    pattern = "/" + pattern.lstrip("/")
    top_level_glob = root.rstrip("/") + _split_at_wildcard(pattern)[1]
    if not Location(spark, top_level_glob).matches():
        return spark.createDataFrame(
            [], f"file_path string, line_no bigint, {column} string"
        )
    lines_sql = let(
        "lines",
        r"split(text, '\n')",
        "slice(lines, 1, size(lines) - int(element_at(lines, -1) = ''))",
    )
    return (
        _read_files_under(
            spark, Location(spark, root), top_level_glob, None, path_matches(pattern)
        )
        .selectExpr("file_path", f"posexplode({lines_sql}) AS (at, {column})")
        .selectExpr("file_path", "at + 1L AS line_no", column)
    )


def explode_lines(files: DataFrame, text_column: str) -> DataFrame:
    """Explode ``text_column`` into one row per line, replacing it with ``line_no`` (1-based) and ``line_text``."""
    lines_sql = (
        rf"split(regexp_replace({text_column}, r'(\r\n|\r|\n)\z', ''), r'\r\n|\r|\n')"
    )
    exploded = files.selectExpr("*", f"posexplode({lines_sql}) AS (line_no, line_text)")
    return with_columns(exploded, line_no="bigint(line_no + 1)").drop(text_column)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single configuration file into ``line_no`` and ``line_text`` columns."""
    return explode_lines(spark.read.text(path, wholetext=True), "value")
