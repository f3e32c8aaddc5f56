"""Command-line interface for corpus jobs: ``python -m stormcell.llm <job> --data <folder> --result <dataset>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from stormcell.llm import jobs
from stormcell.session import build_session
from stormcell.sinks.parquet import write_partitioned
from stormcell.workspace import scratch_space

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.url_verdicts,
        jobs.repeated_passages,
        jobs.near_duplicate_documents,
        jobs.document_fingerprints,
        jobs.toxicity_scores,
        jobs.language_model_scores,
        jobs.benchmark_contamination,
        jobs.pseudonymized_documents,
        jobs.source_mix,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(
        f"{name:26}{inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "stormcell.llm", epilog=jobs_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--result", required=True, help="a new dataset for the job's result"
    )
    options = parser.parse_args(argv)
    spark = build_session(f"stormcell {options.job}")
    with scratch_space(spark):
        write_partitioned(JOBS[options.job](spark, options.data), options.result)


if __name__ == "__main__":
    main()
