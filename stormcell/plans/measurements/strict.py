"""All-or-nothing load per sender: no rows are written for a sender with any invalid file or object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.functions.times import date_prefix
from stormcell.plans.measurements import quarantine
from stormcell.plans.measurements.load import decode_days
from stormcell.plans.measurements.lookups import Lookups
from stormcell.plans.measurements.objects import IS_FIRST_OF_FILE
from stormcell.plans.measurements.wide import build_wide_rows
from stormcell.sinks.parquet import write_dataset
from stormcell.sources.record_schema import RecordSchema
from stormcell.workspace import materialize, scratch_space


def load_by_sender(
    files: DataFrame,
    lookups: Lookups,
    table: str,
    schema: RecordSchema,
    days: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Load each sender's files independently in a single pass and return the outcome per sender.

    ``<output_dir>/verdicts`` is written first and records one invalid file and its reason for each failed
    sender. Rows from the other senders are then written to ``<output_dir>/rows``, partitioned by day and
    tagged with the sender. Rows from different senders are never merged.
    """
    is_fatal = quarantine.is_fatal(days)
    xml_files = files.select("file_path", "sender", "xml_text")
    with scratch_space(files.sparkSession):
        decoded = materialize(
            decode_days(xml_files, lookups, table, schema, days), "objects"
        )
        sender_metrics = decoded.groupBy("sender").agg(
            *aliased_columns(
                n_files=f"count_if({IS_FIRST_OF_FILE})",
                n_bad_files=f"count_if({is_fatal} AND object_pos IS NULL)",
                n_bad_objects=f"count_if({is_fatal} AND object_pos IS NOT NULL)",
                first_fault=f"min(if({is_fatal}, struct(file_path, reason), NULL))",
            )
        )
        outcomes = write_dataset(
            with_columns(
                sender_metrics, outcome="if(first_fault IS NULL, 'loaded', 'failed')"
            ),
            f"{output_dir}/verdicts",
        )
        valid_sender_objects = decoded.join(
            outcomes.filter("outcome = 'loaded'"), "sender", "left_semi"
        )
        rows = build_wide_rows(valid_sender_objects, table, schema, within=["sender"])
        written_rows = write_dataset(
            with_columns(rows, load_day=date_prefix("begintime")),
            f"{output_dir}/rows",
            "load_day",
        )
    row_counts = written_rows.groupBy("sender").agg(
        *aliased_columns(n_stored="count(1)")
    )
    return outcomes.join(row_counts, "sender", "left").fillna({"n_stored": 0})
