"""Compare operators with brute-force results on skewed data, where one key holds at least a third of the rows."""

import random
import statistics
from itertools import pairwise

import pytest

from stormcell.operators import joins
from stormcell.operators.box_join import Grid, box_join
from stormcell.operators.dissolve import dissolve
from stormcell.operators.graph.blockwise import find_nearest_sources, page_rank
from stormcell.operators.graph.components import connected_components
from stormcell.operators.graph.numbering import vertex_block_id, build_indexed_graph
from stormcell.operators.joins import blocked_join, crowded_keys, with_group_aggregates
from stormcell.operators.running import (
    exact_median,
    with_running_aggregates,
    with_previous_row,
)
from stormcell.operators.spans import explode_range, merge_spans
from stormcell.workspace import create_small_df
from tests.brute_force import graphs
from tests.odd_tables import rectangle_ring
from tests.support import assert_rows, group_by, total

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def skewed(rng):
    return [
        (rng.choice([0, rng.randrange(12)]), pos, rng.choice([None, *range(9)]))
        for pos in range(-60, 60)
    ]


def make_df(spark, rows):
    return create_small_df(spark, rows, "key int, place int, value int")


def test_group_aggregates(spark, skewed):
    totals = {
        key: total(row[2] for row in rows)
        for key, rows in group_by(skewed, lambda row: row[0]).items()
    }
    result_df = with_group_aggregates(
        make_df(spark, skewed), ["key"], ["place"], total=("sum", "value")
    )
    assert_rows(result_df, [(*row, totals[row[0]]) for row in skewed])


def test_detects_hot_keys(spark, skewed):
    assert_rows(crowded_keys(make_df(spark, skewed), ["key"], 30), [(0,)])
    assert crowded_keys(make_df(spark, skewed), ["key"], len(skewed)) is None


@pytest.mark.parametrize("labels", [None, ("value", "other_value")])
def test_blocked_join_finds_every_pair_once(spark, skewed, labels):
    rows = [(key, pos, min(value or 0, 3)) for key, pos, value in skewed]
    left_df = make_df(spark, rows)
    result_df = blocked_join(
        left_df, left_df.toDF("key", "other_place", "other_value"), ["key"], 8, labels
    )
    assert_rows(
        result_df,
        [
            (*a, *b[1:])
            for a in rows
            for b in rows
            if a[0] == b[0] and not (labels and a[2] == b[2])
        ],
    )


@pytest.mark.parametrize("bucket", [None, "floor(place / 7)"])
def test_running_aggregates_and_lag_cross_bucket_boundaries(spark, skewed, bucket):
    preceding = {
        row: [other for other in skewed if other[0] == row[0] and other[1] < row[1]]
        for row in skewed
    }
    sums_df = with_running_aggregates(
        make_df(spark, skewed), ["key"], ["place"], bucket, before=("sum", "value")
    )
    assert_rows(
        sums_df,
        [(*row, total(other[2] for other in rows)) for row, rows in preceding.items()],
    )
    lagged_df = with_previous_row(
        make_df(spark, skewed), ["key"], ["place"], ["value"], bucket
    )
    assert_rows(
        lagged_df.selectExpr(
            "place", "previous.place AS place_before", "previous.value"
        ),
        [
            (row[1], *(rows[-1][1:] if rows else (None, None)))
            for row, rows in preceding.items()
        ],
    )


def test_exact_median(spark, skewed):
    rows = [row for row in skewed if row[2] is not None]
    result_df = exact_median(
        make_df(spark, rows).groupBy("key", "value").count(), ["key"], "value", "count"
    )
    by_key = group_by(rows, lambda row: row[0])
    assert_rows(
        result_df,
        [
            (key, float(statistics.median(row[2] for row in rows)))
            for key, rows in by_key.items()
        ],
    )


def test_merges_spans_across_bucket_boundaries(spark, skewed):
    spans = sorted(
        (key, 3 * pos, 3 * pos + (value or 0), 1) for key, pos, value in skewed
    )
    expected = []
    for key, start, end, _ in spans:
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            expected[-1] = (
                key,
                expected[-1][1],
                max(end, expected[-1][2]),
                expected[-1][3] + 1,
            )
        else:
            expected.append((key, start, end, 1))
    spans_df = create_small_df(
        spark, spans, "key int, span_start int, span_end int, n int"
    )
    assert_rows(merge_spans(spans_df, ["key"], 10, {"n": "sum"}), expected)


def test_ranges_are_exploded_in_chunks(spark):
    ranges = [(-5, 6), (3, 3), (4, 3)]
    result_df = explode_range(
        create_small_df(spark, ranges, "low int, high int"), "low", "high", "n", chunk=4
    )
    assert_rows(
        result_df,
        [(low, high, n) for low, high in ranges for n in range(low, high + 1)],
    )


@pytest.mark.parametrize("block_rows", [10, 1000])
def test_box_join_handles_points_hotspots_and_large_boxes(spark, rng, block_rows):
    def generate_boxes():
        for box_id in range(60):
            x, y = (
                (0.0, 0.0)
                if box_id % 3 == 0
                else (float(rng.randint(-20, 20)), rng.uniform(-20, 20))
            )
            yield box_id, x, x + rng.choice([0, 1, 4, 300]), y, y + rng.choice(
                [0, 1, 4, 9]
            )

    left = list(generate_boxes())
    right = list(generate_boxes())
    dfs = (
        create_small_df(
            spark,
            rows,
            f"{side} int, {side}0 double, {side}1 double, {side}2 double, {side}3 double",
        )
        for side, rows in (("a", left), ("b", right))
    )
    grid = Grid([("a0", "a1"), ("a2", "a3")], [("b0", "b1"), ("b2", "b3")], 1)
    assert_rows(
        box_join(*dfs, [grid], block_rows=block_rows).select("a", "b"),
        [
            (a[0], b[0])
            for a in left
            for b in right
            if a[1] <= b[2] and b[1] <= a[2] and a[3] <= b[4] and b[3] <= a[4]
        ],
    )


def test_connected_components_of_chain_and_hub_exceeding_in_memory_limit(spark, rng):
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((99, leaf) for leaf in range(50, 90)),
        (95, 95),
    ]
    result_df = connected_components(
        spark.range(100).toDF("vertex"),
        create_small_df(spark, edges, "src bigint, dst bigint"),
        links_in_memory=4,
    )
    assert_rows(result_df, graphs.least_connected(range(100), edges).items())


@pytest.mark.parametrize(
    ("nodes_per_block", "edges_per_block"), [(5, 1000), (1000, 12)]
)
def test_graph_algorithms_across_multiple_blocks(
    spark, rng, nodes_per_block, edges_per_block
):
    pairs = {
        (0, 1),
        (1, 0),
        *((node, rng.randrange(node)) for node in 2 * [*range(2, 14)]),
    }
    edges = [
        (*pair, float(rng.randint(1, 9)))
        for pair in pairs
        if nodes_per_block == 5 or pair != (0, 1)
    ]
    graph = build_indexed_graph(
        create_small_df(spark, edges, "node int, to int, weight double"),
        ["node"],
        ["to"],
        nodes_per_block,
    )
    node_by_vertex = {row.vertex: row.node for row in graph.nodes.collect()}
    assert graph.nodes.selectExpr(vertex_block_id("vertex")).distinct().count() == 3

    ranks = page_rank(
        graph.nodes, graph.edges, edges_per_block=edges_per_block
    ).collect()
    assert_rows(
        [(node_by_vertex[row.vertex], row.rank) for row in ranks],
        graphs.page_rank(range(14), edges).items(),
        1e-7,
    )

    nearest = find_nearest_sources(
        graph.nodes.filter("node >= 12"), graph.edges, edges_per_block
    ).collect()
    assert {
        node_by_vertex[row.vertex]: (row.hops, node_by_vertex[row.origin])
        for row in nearest
    } == graphs.find_nearest_targets(
        [12, 13], [(target, source) for source, target, _ in edges]
    )


def test_graph_algorithms_on_large_graph_with_hub_and_long_chain(spark, rng):
    pairs = {*pairwise(range(1500)), *((node, 0) for node in range(1499, 2500))}
    pairs |= {(node, rng.randrange(1500, 2500)) for node in 2 * [*range(1499, 2500)]}
    edges = [(*pair, float(rng.randint(1, 9))) for pair in pairs]
    graph = build_indexed_graph(
        create_small_df(spark, edges, "node int, to int, weight double"),
        ["node"],
        ["to"],
        500,
    )
    node_by_vertex = {row.vertex: row.node for row in graph.nodes.collect()}

    ranks = [
        (node_by_vertex[row.vertex], row.rank)
        for row in page_rank(graph.nodes, graph.edges).collect()
    ]
    assert_rows(ranks, graphs.page_rank(range(2500), edges).items(), 1e-7)
    nearest = find_nearest_sources(
        graph.nodes.filter("node IN (3, 700)"), graph.edges
    ).collect()
    assert {
        node_by_vertex[row.vertex]: (row.hops, node_by_vertex[row.origin])
        for row in nearest
    } == graphs.find_nearest_targets(
        [3, 700], sorted((target, source) for source, target in pairs)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    skewed_df = spark.range(300).selectExpr("if(id % 2 = 0, 0, id % 20) AS key", "id")
    lookup_df = spark.range(10).selectExpr("id AS key", "-id AS value")
    lookup = joins.SkewAwareLookup(lookup_df, ["key"], "lookup")
    assert not lookup.is_small
    assert_rows(
        lookup.join(skewed_df, ["id"], how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


def test_dissolve_preserves_hole_and_merges_overlapping_polygons(spark, with_settings):
    border_rings = [
        rectangle_ring(0.0, 0.0, 3, 1),
        rectangle_ring(0.0, 2.0, 3, 1),
        rectangle_ring(0.0, 0.0, 1, 3),
        rectangle_ring(2.0, 0.0, 1, 3),
    ]
    overlapping_rings = [
        rectangle_ring(10.0, 10.0, 1 + step / 16, 1) for step in range(17)
    ]
    shapes = [
        (shape_id, [ring])
        for shape_id, ring in enumerate(border_rings + overlapping_rings)
    ]
    with with_settings({"spark.sql.shuffle.partitions": "2"}):
        members_df, outlines_df = dissolve(
            create_small_df(
                spark, shapes, "shape bigint, rings array<array<array<double>>>"
            ),
            [],
            4,
        )
        assert_rows(
            members_df, [(shape_id, 0 if shape_id < 4 else 4) for shape_id, _ in shapes]
        )
        vertices = {
            row.component: [set(map(tuple, ring)) for ring in row.rings]
            for row in outlines_df.collect()
        }
    expected = {
        0: [rectangle_ring(0, 0, 3), rectangle_ring(1, 1, 1)],
        4: [rectangle_ring(10, 10, 2, 1)],
    }
    assert vertices == {
        component: [set(map(tuple, ring)) for ring in rings]
        for component, rings in expected.items()
    }
