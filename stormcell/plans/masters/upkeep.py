"""Master table maintenance: composite keys, counter profiling and schema migration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.functions.numbers import finite_or_null
from stormcell.functions.sql import literal, aliased_columns, with_columns
from stormcell.functions.times import date_prefix
from stormcell.plans.masters.counters import counter_columns
from stormcell.plans.measurements.keys import key_columns, record_key
from stormcell.sinks.parquet import write_dataset
from stormcell.sources.record_schema import RecordSchema


def with_record_key(master: DataFrame, table: str) -> DataFrame:
    """Add ``table_name`` and ``record_key`` columns, derived the same way as for newly loaded records."""
    return with_columns(master, table_name=literal(table), record_key=record_key(table))


def key_usage(keyed_df: DataFrame) -> DataFrame:
    """Return the row count and latest load time for each composite key."""
    return keyed_df.groupBy("table_name", "record_key").agg(
        *aliased_columns(n_rows="count(1)", last_loaded_at="max(loaded_at)")
    )


def profile_counters(master: DataFrame, table: str) -> DataFrame:
    """Compute the count, zero count, minimum, maximum and mean of finite values per day and counter.

    The table is aggregated in wide format, so only one row per day needs to be unpivoted.
    """
    counters = counter_columns(master)
    profile_structs = ", ".join(
        f"""struct({literal(c.upper())} AS counter, count(1) AS n_rows, count({c}) AS n_values,
                   count_if({c} = 0) AS n_zero, min({c}) AS min_value, max({c}) AS max_value,
                   avg({c}) AS mean_value)"""
        for c in counters
    )
    return (
        with_columns(
            master, **{counter: finite_or_null(counter) for counter in counters}
        )
        .groupBy(*aliased_columns(load_day=date_prefix("begintime")))
        .agg(*aliased_columns(profiles=f"array({profile_structs})"))
        .selectExpr(
            f"{literal(table)} AS table_name", "load_day", "inline_outer(profiles)"
        )
    )


def migrate(
    master: DataFrame, table: str, schema: RecordSchema, path: str
) -> DataFrame:
    """Write every row of ``master`` to a new dataset with the columns and defaults of ``schema``."""
    return write_dataset(
        master.selectExpr(*schema.columns(master, key_columns(table), cast=False)), path
    )
