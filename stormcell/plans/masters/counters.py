"""Descriptive names for the counter columns of the two master tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from stormcell.functions.numbers import ratio_of_sums

# Cell counters.
SETUP_ATTEMPTS = "c41001"
SETUP_SUCCESSES = "c41002"
DROPS = "c41003"
NORMAL_RELEASES = "c41004"
DOWNLINK_MB = "c41005"
MEAN_USERS = "c41007"
PEAK_USERS = "c41008"
POWER_DBM = "c41009"
SECONDS_UNAVAILABLE = "c41010"
NOISE_DBM = "c41011"
SETUPS_REFUSED = "c41012"

# Neighbour-relation counters.
SOFT_ATTEMPTS = "c52001"
SOFT_SUCCESSES = "c52002"
HARD_ATTEMPTS = "c52003"
HARD_SUCCESSES = "c52004"

RELEASES = f"({DROPS} + {NORMAL_RELEASES})"
DROP_RATE = ratio_of_sums(DROPS, RELEASES)


def counter_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that match the counter naming pattern."""
    return [column for column in df.columns if re.fullmatch(r"c[0-9]+", column)]
