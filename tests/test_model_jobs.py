import json
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from stormcell.plans.inputs import cell_periods
from stormcell.plans.masters.plain_sql import PERIODS_CTE
from stormcell.plans.models import drop_risk, fits, forecast, jobs, plain_sql, profiles
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    group_by,
    query_duckdb,
)

HELD_OUT_START = datetime(2015, 7, 20)


def query_periods(data_dir, condition="true"):
    return query_duckdb(data_dir, f"WITH {PERIODS_CTE} FROM periods WHERE {condition}")


def cell_of(row):
    return row.rnc_id, row.nodeb_id, row.cell_id


def test_power_fit_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.cell_power_fit(spark, data_dir), data_dir, plain_sql.POWER_FIT_SQL
    )


def test_principal_components_match_svd(spark, data_dir):
    counters = [
        "c41001",
        "c41003",
        "c41005",
        "c41007",
        "c41008",
        "c41009",
        "c41011",
        "c41012",
    ]
    complete_rows = query_periods(data_dir, " + ".join(counters) + " IS NOT NULL")
    counters = [
        name
        for name in counters
        if len({getattr(row, name) for row in complete_rows}) > 1
    ]
    values = np.array(
        [[getattr(row, name) for name in counters] for row in complete_rows]
    )
    _, singular_values, components = np.linalg.svd(
        (values - values.mean(0)) / values.std(0), full_matrices=False
    )
    expected = [
        (
            i + 1,
            name.upper(),
            float(weight * np.sign(max(components[i], key=abs))),
            float(singular_values[i] ** 2 / values.size),
            len(values),
        )
        for i in range(3)
        for name, weight in zip(counters, components[i])
    ]
    assert_rows(jobs.counter_components(spark, data_dir), expected, tolerance=1e-7)


def test_component_count_is_limited_by_non_constant_counters_and_row_count(spark):
    df = spark.createDataFrame(
        [(1.0, 5.0, 9.0), (2.0, 5.0, 4.0), (4.0, 5.0, 3.0)],
        "c1 double, c2 double, c3 double",
    )
    result_df = fits.compute_principal_components(df, df.columns).select(
        "component", "counter", "weight"
    )
    weight = 0.5**0.5
    assert_rows(
        result_df,
        [(1, "C1", weight), (1, "C3", -weight), (2, "C1", weight), (2, "C3", weight)],
    )
    assert fits.compute_principal_components(df.limit(1), df.columns).isEmpty()


def test_forecast_has_a_row_per_cell_and_half_hour(spark, data_dir):
    actuals = {
        (row.begintime, *cell_of(row)): row.c41005
        for row in query_periods(data_dir, "local_day = '2015-07-20'")
    }
    slots = [str(HELD_OUT_START + timedelta(minutes=30 * slot)) for slot in range(48)]
    expected = [
        (
            slot,
            *cell,
            sum(row.c41005 for row in history) / len(history),
            actuals.get((slot, *cell)),
        )
        for cell, history in group_by(
            query_periods(data_dir, "local_day < '2015-07-20' AND c41005 IS NOT NULL"),
            cell_of,
        ).items()
        for slot in slots
    ]
    forecast_df = jobs.cell_traffic_forecast(spark, data_dir)
    assert_rows(
        forecast_df.filter("forecast_mb BETWEEN 0 AND 1e300").drop("forecast_mb"),
        expected,
    )


def test_forecast_outperforms_mean_baseline_on_held_out_day(
    spark, sample_dir, tmp_path
):
    rows = collect_rows(
        jobs.cell_traffic_forecast(spark, sample_dir, str(tmp_path)).filter(
            "actual_mb IS NOT NULL"
        )
    )
    errors = {
        f"{name}_mae": np.mean(
            [abs(getattr(r, f"{name}_mb") - r.actual_mb) for r in rows]
        )
        for name in ("forecast", "baseline")
    }
    assert errors["forecast_mae"] <= 0.6 * errors["baseline_mae"]
    assert json.loads((tmp_path / "quality.json").read_text()) == pytest.approx(
        {"n_compared": len(rows), **errors}
    )


def test_models_do_not_leak_future_data(spark, odd_dir):
    full_df = cell_periods(spark, odd_dir)
    history_df = full_df.filter("begintime < '2015-07-19'")
    assert_rows(
        forecast.train(full_df, date(2015, 7, 19)),
        collect_rows(forecast.train(history_df, date(2015, 7, 19))),
    )
    before_cutoff = "begintime < '2015-07-18 23:30:00'"
    assert_rows(
        drop_risk.build_labeled_examples(full_df).filter(before_cutoff),
        collect_rows(
            drop_risk.build_labeled_examples(history_df).filter(before_cutoff)
        ),
    )


def test_drop_risk_scores_every_held_out_example(spark, data_dir):
    labels_sql = f"""
        WITH {PERIODS_CTE}
        SELECT a.begintime, rnc_id, nodeb_id, cell_id, 20 * b.c41003 > b.c41003 + b.c41004 AS high_drop
        FROM periods a JOIN periods b USING (rnc_id, nodeb_id, cell_id)
        WHERE b.t = a.t + INTERVAL 30 MINUTE AND b.c41003 + b.c41004 >= 20 AND a.local_day >= '2015-07-20'"""
    assert_matches_sql(
        jobs.cell_drop_risk(spark, data_dir)
        .filter("risk BETWEEN 0 AND 1")
        .drop("risk"),
        data_dir,
        labels_sql,
    )


def test_drop_risk_is_accurate_and_deterministic(spark, sample_dir, tmp_path):
    rows = collect_rows(jobs.cell_drop_risk(spark, sample_dir, str(tmp_path)))
    pos_scores, neg_scores = (
        np.array([row.risk for row in rows if row.high_drop == label])
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.75
    assert json.loads((tmp_path / "quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)
    assert_rows(jobs.cell_drop_risk(spark, sample_dir), rows)


def test_profile_clusters_report_peak_hours_and_centroid_distances(spark, data_dir):
    profile_by_cell = {}
    for cell, rows in group_by(
        query_periods(data_dir, "c41005 IS NOT NULL"), cell_of
    ).items():
        hourly_means = np.array(
            [
                np.mean([r.c41005 for r in hour_rows])
                for _, hour_rows in sorted(group_by(rows, lambda r: r.t.hour).items())
            ]
        )
        if len(hourly_means) == 24 and hourly_means.sum() > 0:
            profile_by_cell[cell] = hourly_means / hourly_means.sum()
    actual = collect_rows(jobs.cell_profile_clusters(spark, data_dir))
    cluster_by_cell = {cell_of(row): row.cluster_no for row in actual}
    centroids = {
        cluster: np.mean([profile_by_cell[c] for c in cells], axis=0)
        for cluster, cells in group_by(profile_by_cell, cluster_by_cell.get).items()
    }
    assert sorted(centroids) == [0, 1, 2, 3]
    assert_rows(
        actual,
        [
            (
                *c,
                int(profile.argmax()),
                cluster_by_cell[c],
                float(np.linalg.norm(profile - centroids[cluster_by_cell[c]])),
            )
            for c, profile in profile_by_cell.items()
        ],
    )


def test_profile_clusters_have_low_inertia_and_do_not_depend_on_partitioning(
    spark, sample_dir
):
    profiles_df = profiles.build_hourly_profiles(cell_periods(spark, sample_dir))
    rows = collect_rows(profiles.assign_clusters(profiles_df))

    def compute_inertia(members):
        return np.var([row.profile for row in members], axis=0).sum() * len(members)

    assert sum(
        map(compute_inertia, group_by(rows, lambda row: row.cluster_no).values())
    ) <= 0.3 * compute_inertia(rows)
    assert_rows(profiles.assign_clusters(profiles_df.repartition(5)), rows)


def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    profiles_df = spark.createDataFrame(
        [(i, [i % 3 / 2, 1 - i % 3 / 2]) for i in range(7)],
        "cell_id int, profile array<double>",
    )
    clusters = group_by(
        collect_rows(profiles.assign_clusters(profiles_df)), lambda row: row.cluster_no
    )
    assert sorted(clusters) == [0, 1, 2]
    assert all(
        len({row.cell_id % 3 for row in rows}) == 1 for rows in clusters.values()
    )
