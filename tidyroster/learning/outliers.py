"""Unsupervised anomaly scoring for accounts.

Each account is measured on a few *signals* for which a high value is suspicious. A signal's
surprisal is -log10 of the fraction of accounts in the same histogram bin or a higher one. This
assumes no distribution and needs no labels, and one extreme account cannot mask other outliers as
it would with means and variances.

Signals in the same *group* are correlated: a busy user also has more failed logins. So the score
takes the maximum surprisal in each of the four groups and sums them.

A tail probability measures how rare a value is, but not how far it is from the rest: surprisal is
bounded by the logarithm of the number of accounts. So a few accounts separated from the rest by a
large *gap* in an activity or assignment signal are flagged regardless of their score.
"""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.rules import user_quality_checks
from tidyroster.functions.text import is_blank
from tidyroster.operators.cleaning import normalize_label
from tidyroster.operators.counts import child_counts
from tidyroster.operators.identity import username_match_key
from tidyroster.operators.skew import with_group_aggregates
from tidyroster.sources.scratch import materialize

SIGNAL_GROUPS = {
    # Detects bots and service accounts.
    "activity": ("log_count", "busiest_day", "failed_logins", "broken_entries"),
    # Detects imports that ran more than once.
    "assignments": ("role_count", "division_count"),
    # Detects test accounts.
    "username": ("same_username", "username_length"),
    # Detects imports into the wrong columns.
    "profile": ("profile_defects", "impossible_birth_date", "profile_kilobytes"),
}
SIGNALS = tuple(signal for signals in SIGNAL_GROUPS.values() for signal in signals)

FAILED_LOGIN_ACTION = "login_failed"

# If the signal groups were independent, 1% of accounts would reach this score (Fisher's method).
ANOMALY_THRESHOLD = 4.36

# Values are binned on a logarithmic scale, so a signal has at most 256 bins.
_BINS_PER_DOUBLING = 4

# These signals are row counts, which an automated process can inflate without bound.
_ROW_COUNT_SIGNALS = (*SIGNAL_GROUPS["activity"], *SIGNAL_GROUPS["assignments"])

# Gap outliers must be at most 1% of accounts and at least an order of magnitude above the rest.
_MAX_OUTLIER_FRACTION = 0.01
_OUTLIER_GAP_BINS = math.log2(10) * _BINS_PER_DOUBLING


def _compute_activity_signals(logs: DataFrame) -> DataFrame:
    daily_counts = logs.groupBy(
        F.col("user_id").alias("id"), F.to_date("created_at").alias("day")
    ).agg(
        F.count("*").alias("entries"),
        F.count_if(normalize_label("user_logs") == FAILED_LOGIN_ACTION).alias("failed"),
        F.count_if(is_blank("action") | F.isnull("created_at")).alias("broken"),
    )
    return daily_counts.groupBy("id").agg(
        F.sum("entries").alias("log_count"),
        F.max(F.when(F.isnotnull("day"), F.col("entries"))).alias("busiest_day"),
        F.sum("failed").alias("failed_logins"),
        F.sum("broken").alias("broken_entries"),
    )


def _compute_profile_signals(users: DataFrame, today: date) -> DataFrame:
    defects = {
        name: F.when(check, 1).otherwise(0)
        for name, check in user_quality_checks(today).items()
    }
    profile_text = F.concat_ws(
        "", "full_name", "bio", "long_bio", "profile_json", "address"
    )
    signals = users.select(
        "id",
        username_match_key().alias("username"),
        F.length("username").alias("username_length"),
        sum(defects.values()).alias("profile_defects"),
        defects["invalid_birth_date"].alias("impossible_birth_date"),
        F.floor(F.octet_length(profile_text) / 1024).alias("profile_kilobytes"),
    )
    with_counts = with_group_aggregates(
        signals, ["username"], {"holders": F.count("username")}
    )
    return with_counts.withColumn(
        "same_username", F.greatest(F.col("holders") - 1, F.lit(0))
    )


def compute_account_signals(
    users: DataFrame,
    roles: DataFrame,
    divisions: DataFrame,
    logs: DataFrame,
    today: date,
) -> DataFrame:
    """Return each user's id and one count column per signal in ``SIGNALS``."""
    assignments = child_counts({"user_roles": roles, "user_divisions": divisions}).drop(
        "log_count"
    )
    return (
        _compute_profile_signals(users, today)
        .join(_compute_activity_signals(logs), "id", "left")
        .join(assignments, "id", "left")
        .selectExpr(
            "id", *(f"bigint(coalesce({name}, 0)) AS {name}" for name in SIGNALS)
        )
    )


def _level(signal: str) -> Column:
    return (F.log2(F.col(signal) + 1) * _BINS_PER_DOUBLING).cast("int")


def _compute_histograms(signals: DataFrame) -> dict[str, dict[int, int]]:
    """Count the accounts in each bin of each signal. The collected result has a bounded size."""
    unpivoted = signals.unpivot([], list(SIGNALS), "signal", "value")
    histograms = defaultdict(dict)
    for signal, bin_index, count in (
        unpivoted.groupBy("signal", _level("value")).count().collect()
    ):
        histograms[signal][bin_index] = count
    return {signal: histograms[signal] for signal in SIGNALS}


def _compute_surprisals(
    histograms: dict[str, dict[int, int]],
) -> dict[str, list[float]]:
    """Return each signal's surprisals, indexed by bin."""

    def compute_bin_surprisals(histogram: dict[int, int]) -> list[float]:
        tail_count = total = sum(histogram.values())
        surprisals = []
        for bin_index in range(max(histogram, default=-1) + 1):
            surprisals.append(math.log10(total / tail_count))
            tail_count -= histogram.get(bin_index, 0)
        return surprisals or [0.0]

    return {signal: compute_bin_surprisals(histograms[signal]) for signal in SIGNALS}


def _is_gap_outlier(signal: str, histogram: dict[int, int]) -> Column:
    """Return whether an account is one of the few above a wide gap in a signal's histogram."""
    tail_count = total = sum(histogram.values())
    for lower_bin, upper_bin in pairwise(sorted(histogram)):
        tail_count -= histogram[lower_bin]
        if (
            upper_bin - lower_bin >= _OUTLIER_GAP_BINS
            and tail_count <= _MAX_OUTLIER_FRACTION * total
        ):
            return _level(signal) >= upper_bin
    return F.lit(False)


def score_accounts(
    signals: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``anomaly_score``, ``is_unusual`` and ``main_signal`` to ``compute_account_signals`` output."""
    signals = materialize(signals)
    histograms = _compute_histograms(signals)
    surprisals = {
        signal: F.expr(f"array({', '.join(f'{value}D' for value in bin_surprisals)})")[
            _level(signal)
        ]
        for signal, bin_surprisals in _compute_surprisals(histograms).items()
    }
    top_signal = F.greatest(
        *(
            F.struct(surprisal.alias("surprise"), F.lit(signal).alias("signal"))
            for signal, surprisal in surprisals.items()
        )
    )
    score = sum(
        F.greatest(*map(surprisals.get, group)) for group in SIGNAL_GROUPS.values()
    )
    is_outlier = F.greatest(
        *(_is_gap_outlier(signal, histograms[signal]) for signal in _ROW_COUNT_SIGNALS)
    )
    return signals.select(
        "id",
        score.alias("anomaly_score"),
        ((score >= threshold) | is_outlier).alias("is_unusual"),
        F.when(top_signal["surprise"] > 0, top_signal["signal"]).alias("main_signal"),
        *SIGNALS,
    )
