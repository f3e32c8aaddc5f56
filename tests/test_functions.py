import math
import random

import pytest

from stormcell.functions import arrays, text, times
from stormcell.functions.sql import literal
from stormcell.workspace import create_small_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, with_settings):
    """Assert that a SQL expression on column ``given`` returns the expected values, with ANSI mode on and off."""

    def assert_expr(sql, cases):
        with with_settings({"spark.sql.ansi.enabled": request.param}):
            result_df = create_small_df(
                spark, [(value,) for value in cases], "given string"
            ).selectExpr("given", sql)
            assert dict(result_df.collect()) == cases

    return assert_expr


def test_parses_integers_strictly(check):
    invalid_cases = dict.fromkeys(["2147483648", " 7", "7\n", "7.0", "٧", "", None])
    check(
        text.parse_int32("given"), {"+07": 7, "-2147483648": -(2**31), **invalid_cases}
    )
    check(text.identifier("given"), {18 * "9": 10**18 - 1, 19 * "1": None, "+1": None})


def test_extracts_first_integer_after_first_anchor(check):
    cases = {
        "1/RNC_a/007/RNC8": 7,
        "rnc1": None,
        "5RNC": None,
        "RNC99999999999 RNC1": None,
        "RNC٣4": 4,
    }
    check(text.extract_int_after("given", "RNC"), cases)


def test_drops_only_trailing_empty_tokens(check):
    check(
        text.tokens("given"),
        {" a  b  ": ["", "a", "", "b"], "a\t": ["a\t"], "  ": [], "": [""], None: [""]},
    )


def test_validates_local_datetimes(check):
    invalid = [
        "2015-07-20 24:00:00",
        "2015-02-29 00:00:00",
        "2015-7-20 00:00:00",
        "2015-07-20T00:00:00",
    ]
    check(
        times.is_valid_local_datetime("given"),
        {"2016-02-29 23:59:59": True, **dict.fromkeys(invalid, False)},
    )


def test_local_time_arithmetic_ignores_daylight_saving(check):
    shifted_expr = times.format_local_seconds(
        f"{times.to_local_seconds('given')} + 1800"
    )
    check(
        shifted_expr,
        {
            "2015-03-08 01:45:00": "2015-03-08 02:15:00",
            "1969-12-31 23:45:01": "1970-01-01 00:15:01",
        },
    )


def test_parses_feed_timestamps(check):
    cases = {"1437422400500": 1437422400500, "2015-07-20T20:00:00Z": 1437422400000}
    invalid_cases = dict.fromkeys(
        ["1437422400", "2015-07-20T20:00:00", "2015-06-31T00:00:00Z"]
    )
    check(f"unix_millis({times.feed_instant('given')})", cases | invalid_cases)


def test_literal_escapes_special_characters(spark):
    for value in (
        "it's",
        "back\\slash\\n",
        "line\nfeed",
        "${system:user.name}",
        "\\u0041",
    ):
        assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_scatter_to_dense_keeps_last_non_missing_value_per_slot(spark):
    rng, rows = random.Random(2), []
    for sampler in 50 * [rng.sample, rng.choices]:
        slots = sampler(range(1, 7), k=rng.randrange(7))
        rows.append(
            (slots, [rng.choice([None, math.nan, 0.0, rng.random()]) for _ in slots])
        )
    df = create_small_df(spark, rows, "slots array<int>, numbers array<double>")
    for slots, values, actual in df.selectExpr(
        "*", arrays.scatter_to_dense("slots", "numbers", 6)
    ).collect():
        expected = {
            slot: n
            for slot, n in zip(slots, values)
            if n is not None and not math.isnan(n)
        }
        assert [None if n is None or math.isnan(n) else n for n in actual] == [
            *map(expected.get, range(1, 7))
        ]
