"""Load the alert feed into a raw table, two derived views and a text export.

The load is idempotent: every step overwrites the previous run's output, and the source feed files are
left in place.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import literal, quoted
from stormcell.plans.alerts.feed import layers_query, polygons_query
from stormcell.sinks.delimited import write_delimited
from stormcell.sinks.parquet import write_partitioned
from stormcell.sources.files import path_matches, read_matching_lines
from stormcell.sources.filesystem import Location
from stormcell.workspace import run_concurrently, create_small_df

RAW_TABLE = "alert_raw"
LAYER_VIEW = "alert_layers"
POLYGON_VIEW = "alert_polygons"

_IS_MISSING = {
    "raw": "json_text = ''",
    "layers": "features IS NULL",
    "polygons": "rings IS NULL",
}


class CatalogNames(NamedTuple):
    """Names of the raw table and the two views, each optionally qualified with a ``database.`` prefix."""

    raw: str = RAW_TABLE
    layers: str = LAYER_VIEW
    polygons: str = POLYGON_VIEW


def read_feed(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Read lines from the feed files whose path relative to ``root`` matches the glob ``pattern``."""
    return read_matching_lines(spark, root, pattern, "json_text")


def replace_raw_table(
    lines: DataFrame, pattern: str, raw_dir: str | None = None, name: str = RAW_TABLE
) -> DataFrame:
    """Replace the raw table with the unparsed lines of the files that match ``pattern``.

    If ``raw_dir`` is given, overwrite it and register it in the catalog as an external table visible to other
    sessions. Otherwise, create a session-scoped temporary view that reads the lines in place.
    """
    spark = lines.sparkSession
    raw = lines.filter(path_matches(pattern)).select(
        "file_path", "line_no", "json_text"
    )
    table = _identifier(name)
    if raw_dir is None:
        raw.createOrReplaceTempView(table)
        return spark.table(table)
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(table):
        table_type = spark.catalog.getTable(table).tableType
        if table_type == "MANAGED" or spark.table(table).columns != raw.columns:
            raise ValueError(f"{name} is in use for something other than feed lines")
        if table_type == "VIEW":
            spark.sql(f"DROP VIEW {table}")
    write_partitioned(raw, raw_dir, mode="overwrite")
    location = literal(Location(spark, raw_dir).qualified())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION {location}")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_views(spark: SparkSession, names: CatalogNames = CatalogNames()) -> None:
    """Create or replace the layer view and the polygon view built on it. Both are temporary if the raw table is."""
    is_temporary = spark.catalog.getTable(_identifier(names.raw)).isTemporary
    _replace_view(
        spark, names.layers, layers_query(_identifier(names.raw)), is_temporary
    )
    _replace_view(
        spark, names.polygons, polygons_query(_identifier(names.layers)), is_temporary
    )


def _replace_view(
    spark: SparkSession, name: str, query: str, is_temporary: bool
) -> None:
    spark.catalog.dropTempView(name)
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY ' * is_temporary}VIEW {_identifier(name)} AS {query}"
    )


def _identifier(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def describe_published_objects(
    spark: SparkSession, names: CatalogNames = CatalogNames()
) -> DataFrame:
    """Return the current type and row count of the three catalog objects, as seen from a new session.

    ``n_missing`` counts the empty lines, the layers without features and the features without rings.
    """
    new_session = spark.newSession()

    def describe_object(role: str, name: str) -> tuple[str, str, int, int]:
        kind = (
            "view"
            if new_session.catalog.getTable(name).tableType == "VIEW"
            else "table"
        )
        return (
            role,
            kind,
            *new_session.table(name)
            .selectExpr("count(1)", f"count_if({_IS_MISSING[role]})")
            .first(),
        )

    rows = run_concurrently(
        new_session,
        *(
            partial(describe_object, role, _identifier(name))
            for role, name in names._asdict().items()
        ),
    )
    return create_small_df(
        spark,
        rows,
        "object_role string, object_kind string, n_rows bigint, n_missing bigint",
    )


def list_loaded_files(spark: SparkSession) -> DataFrame:
    """Return the line and byte counts for each file in the raw table."""
    return spark.sql(
        f"""SELECT file_path, count(1) AS n_lines, sum(octet_length(json_text)) AS n_bytes
            FROM {RAW_TABLE} GROUP BY file_path"""
    )


def load_polygons(
    lines: DataFrame, pattern: str, output_dir: str, raw_dir: str | None = None
) -> None:
    """Replace the raw table and both views, and overwrite ``output_dir`` with the polygons as text."""
    spark = lines.sparkSession
    replace_raw_table(lines, pattern, raw_dir)
    replace_views(spark)
    write_delimited(spark.table(POLYGON_VIEW), output_dir)
