"""Model training and scoring jobs that run on the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession

from stormcell.functions.sql import aliased_columns
from stormcell.plans.inputs import cell_periods
from stormcell.plans.models import drop_risk, fits, forecast, profiles
from stormcell.sinks.parquet import write_dataset, write_metrics
from stormcell.workspace import materialize, new_scratch_path

# Default holdout day: models are trained on earlier days and evaluated on this one.
HELD_OUT_DAY = "2015-07-20"


def cell_power_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of transmit power on user count for each cell."""
    return fits.fit_power_regression(cell_periods(spark, data_dir))


def counter_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the counters to find which are correlated and which carry distinct information."""
    return fits.compute_principal_components(cell_periods(spark, data_dir))


def cell_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str = HELD_OUT_DAY,
) -> DataFrame:
    """Forecast each cell's half-hourly downlink volume on ``day``; save the model, forecast and error metrics."""
    periods = cell_periods(spark, data_dir)
    target_date = date.fromisoformat(day)
    output_path = output_dir or new_scratch_path(spark, "traffic-forecast")
    model = write_dataset(forecast.train(periods, target_date), f"{output_path}/model")
    error_metrics = Observation()
    predictions = forecast.predict(model, periods, target_date).observe(
        error_metrics, *aliased_columns(**forecast.ERROR_METRICS)
    )
    saved_predictions = write_dataset(predictions, f"{output_path}/forecast")
    write_metrics(spark, f"{output_path}/quality.json", error_metrics.get)
    return saved_predictions


def cell_drop_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str = HELD_OUT_DAY,
) -> DataFrame:
    """Train a high-drop-rate classifier on the days before ``day`` and score the periods from ``day`` onward."""
    output_path = output_dir or new_scratch_path(spark, "drop-risk")
    examples = materialize(
        drop_risk.build_labeled_examples(cell_periods(spark, data_dir)), "examples"
    )
    train_df, test_df = drop_risk.split(examples, date.fromisoformat(day))
    drop_risk.train(train_df).save(f"{output_path}/model")
    predictions = drop_risk.score(PipelineModel.load(f"{output_path}/model"), test_df)
    write_metrics(
        spark,
        f"{output_path}/quality.json",
        {"area_under_roc": drop_risk.area_under_roc(predictions)},
    )
    return predictions


def cell_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster cells by hourly traffic profile, save the centroids and return the cluster assignments."""
    output_path = output_dir or new_scratch_path(spark, "profile-clusters")
    hourly_profiles = materialize(
        profiles.build_hourly_profiles(cell_periods(spark, data_dir)), "profiles"
    )
    assignments = profiles.assign_clusters(hourly_profiles)
    centroids = write_dataset(
        profiles.compute_centroids(assignments), f"{output_path}/clusters"
    )
    return profiles.with_centroid_distances(assignments, centroids)
