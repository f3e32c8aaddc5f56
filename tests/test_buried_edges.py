"""Tests for dissolving polygons whose edges lie inside another polygon."""

from stormcell.operators import dissolve
from stormcell.workspace import materialize, create_small_df
from tests.odd_tables import rectangle_ring
from tests.support import assert_rows


def test_intersections_inside_another_polygon_are_not_materialized(
    spark, monkeypatch, with_settings, as_if_large
):
    strips = [
        rectangle_ring(0.01 + step / 200, 0.005, 0.002, 0.04) for step in range(6)
    ]
    strips += [
        rectangle_ring(0.005, 0.01 + step / 200, 0.04, 0.002) for step in range(6)
    ]
    enclosing_ring = rectangle_ring(0.0, 0.0, 0.05)
    shapes = [
        (1, shape_id, [ring]) for shape_id, ring in enumerate([enclosing_ring, *strips])
    ] + [(2, 99, [strips[0]])]
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(dissolve, "materialize", materialize_spy)
    with with_settings({"spark.sql.shuffle.partitions": "1"}):
        shapes_df = create_small_df(
            spark, shapes, "day int, shape bigint, rings array<array<array<double>>>"
        )
        members_df, outlines_df = dissolve.dissolve(shapes_df, ["day"])
        assert_rows(
            members_df,
            [(shape_id, 0 if day == 1 else 99) for day, shape_id, _ in shapes],
        )
        vertices = {
            row.component: [set(map(tuple, ring)) for ring in row.rings]
            for row in outlines_df.collect()
        }
    assert vertices == {
        0: [set(map(tuple, enclosing_ring))],
        99: [set(map(tuple, strips[0]))],
    }
    assert (
        materialized["edge-events"].filter("x != x1 OR y != y1").count()
        <= len(strips) ** 2 / 2
    )
