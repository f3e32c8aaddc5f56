"""Predict whether a cell will have a high call drop rate in the next half hour.

High drop rates cluster in time, so the logistic regression uses the cell's own drop rates over the
last half hour, two hours and day as features, along with its load and radio conditions.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from stormcell.functions.numbers import finite_or_null, sum_where_not_null
from stormcell.functions.sql import literal, aliased_columns, with_columns
from stormcell.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    PERIOD_SECONDS,
    to_local_seconds,
)
from stormcell.plans.masters import counters as c
from stormcell.plans.measurements.keys import CELL_COLUMNS, CELL_KEY

# A period needs MIN_RELEASES to be labeled, and is positive if its drop rate exceeds 1 / PRIOR_RELEASES_PER_DROP.
MIN_RELEASES = 20
PRIOR_RELEASES_PER_DROP = 20

# Partition by cell and week so that a long history is distributed across tasks.
_WEEK_SECONDS = 7 * DAY_SECONDS
_CELL_WEEK_WINDOW = f"PARTITION BY {', '.join(CELL_COLUMNS)}, week ORDER BY second"


def _log_odds(drops: str, normal_releases: str) -> str:
    """Return SQL for the log odds of a drop, smoothed towards a 1:50 prior when there are few releases."""
    return f"ln((greatest({drops}, 0) + 0.5D) / (greatest({normal_releases}, 0) + 25))"


def _trailing_window(seconds: int) -> str:
    """Return a window clause over the current period and those that began less than ``seconds`` before it."""
    return f"OVER ({_CELL_WEEK_WINDOW} RANGE BETWEEN {seconds - 1} PRECEDING AND CURRENT ROW)"


def _recent_log_odds(seconds: int) -> str:
    drops = sum_where_not_null(c.DROPS, c.NORMAL_RELEASES)
    normal_releases = sum_where_not_null(c.NORMAL_RELEASES, c.DROPS)
    return _log_odds(
        f"{drops} {_trailing_window(seconds)}",
        f"{normal_releases} {_trailing_window(seconds)}",
    )


FEATURES = {
    "odds_now": _log_odds(c.DROPS, c.NORMAL_RELEASES),
    "odds_two_hours": _recent_log_odds(2 * HOUR_SECONDS),
    "odds_day": _recent_log_odds(DAY_SECONDS),
    "is_bad_now": f"double({PRIOR_RELEASES_PER_DROP} * {c.DROPS} > {c.RELEASES})",
    "log_releases": f"log1p(greatest({c.RELEASES}, 0))",
    "log_refused": f"log1p(greatest({c.SETUPS_REFUSED}, 0))",
    "noise_rise": f"asinh({c.NOISE_DBM} - avg({c.NOISE_DBM}) {_trailing_window(DAY_SECONDS)})",
}


def build_labeled_examples(periods: DataFrame) -> DataFrame:
    """Build trailing features and the ``high_drop`` label for periods whose next half hour can be labeled.

    Each weekly partition also includes the preceding day and following half hour, to cover its boundary periods.
    """

    def week_expr(offset: int) -> str:
        return f"floor((second + {offset}) / {_WEEK_SECONDS})"

    next_window = f"OVER ({_CELL_WEEK_WINDOW} RANGE BETWEEN {PERIOD_SECONDS} FOLLOWING AND {PERIOD_SECONDS} FOLLOWING)"
    is_high_drop = f"if({c.RELEASES} >= {MIN_RELEASES}, {PRIOR_RELEASES_PER_DROP} * {c.DROPS} > {c.RELEASES}, NULL)"
    examples = (
        with_columns(periods, second=to_local_seconds("begintime"))
        .selectExpr(
            "*",
            f"explode(sequence({week_expr(-PERIOD_SECONDS)}, {week_expr(DAY_SECONDS)})) AS week",
        )
        .select(
            *CELL_KEY,
            "second",
            "week",
            *aliased_columns(
                high_drop=f"max({is_high_drop}) {next_window}", **FEATURES
            ),
        )
    )
    return with_columns(
        examples.filter(f"high_drop IS NOT NULL AND week = {week_expr(0)}").drop(
            "week"
        ),
        label="double(high_drop)",
        **{name: f"coalesce({finite_or_null(name)}, 0)" for name in FEATURES},
    )


def split(examples: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split into training examples (label known before ``cutoff_date``) and test examples (starting on or after it)."""
    cutoff = to_local_seconds(literal(f"{cutoff_date} 00:00:00"))
    return examples.filter(f"second + {PERIOD_SECONDS} < {cutoff}"), examples.filter(
        f"second >= {cutoff}"
    )


def train(train_examples: DataFrame) -> PipelineModel:
    """Fit the model, adding one all-zero example per class to handle single-class or empty training data."""
    dummy_examples = train_examples.sparkSession.range(0, 2, numPartitions=1).select(
        *aliased_columns(label="double(id)", **dict.fromkeys(FEATURES, "0D"))
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        train_examples.select("label", *FEATURES).unionByName(dummy_examples)
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict each example's ``risk``, rounded so the result does not depend on task completion order."""
    scored = model.transform(examples).withColumn(
        "probability", vector_to_array("probability")
    )
    return scored.selectExpr(*CELL_KEY, "high_drop", "round(probability[1], 6) AS risk")


def area_under_roc(scored: DataFrame) -> float:
    """Return the ROC AUC of ``risk``, where 0.5 is chance and 1 is perfect."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    return evaluator.evaluate(with_columns(scored, label="double(high_drop)"))
