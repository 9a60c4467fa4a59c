"""Similarity self-join: find all string pairs within a small edit distance without a cross join.

Strings are grouped into *buckets*, initially one per block and length. A string is an *anchor* in
its own bucket and a *probe* in buckets that may hold a longer or shifted match. Only buckets with
few anchors are compared pairwise.

Oversized buckets are split. If a string is divided into ``max_edits + 1`` segments, any string
within ``max_edits`` of it must contain one segment unchanged at nearly the same position (Li, Deng,
Wang and Feng, "Pass-Join", 2011), so each segment gets its own bucket. The same holds for the
remainders of two matching strings once that segment is removed. A bucket that is still oversized,
such as that of a common first name, can therefore be split repeatedly without missing any pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.operators.frames import union_all
from tidyroster.operators.skew import with_group_aggregates, many_to_many_join
from tidyroster.sources.scratch import materialize

# Up to this many anchors, comparing them with every probe is cheaper than splitting again.
MAX_BUCKET_ANCHORS = 64


def _split_buckets(df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each row into its segments' sub-buckets, removing the segment from ``rest``.

    ``gap`` is the length of the bucket's anchors minus the length of the row's own text.
    """
    num_segments = max_edits + 1
    # Shifts are bounded because some unchanged segment has no more edits than segments before it,
    # and likewise after it.
    segment_shifts = ", ".join(
        f"struct({segment}, {shift})"
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    )
    return (
        df.selectExpr("*", f"inline(array({segment_shifts})) AS (segment, shift)")
        .filter(f"abs(shift + gap) <= {max_edits} - segment")
        .selectExpr(
            "*",
            f"int(segment * (length(rest) + gap) DIV {num_segments}) + shift AS start",
            f"int((segment + 1) * (length(rest) + gap) DIV {num_segments}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
        .selectExpr(
            *(
                column
                for column in df.columns
                if column not in ("bucket", "rest", "is_anchor")
            ),
            "xxhash64(bucket, segment, substr(rest, start + 1, stop - start)) AS bucket",
            "left(rest, start) || substr(rest, stop + 1) AS rest",
            "is_anchor AND shift = 0 AS is_anchor",
        )
    )


def candidate_buckets(
    texts: DataFrame, max_edits: int, max_anchors: int = MAX_BUCKET_ANCHORS
) -> DataFrame:
    """Assign strings to buckets, splitting those over ``max_anchors`` for as long as possible."""
    members = texts.selectExpr(
        "*", f"explode(sequence(0, {max_edits})) AS gap"
    ).selectExpr(
        "*",
        "xxhash64(block, length(text) + gap) AS bucket",
        "text AS rest",
        "gap = 0 AS is_anchor",
    )
    bucket_counts = {"anchors": F.count_if("is_anchor"), "members": F.count("*")}
    needs_split = f"anchors > {max_anchors} AND length(rest) + gap > {max_edits}"
    final_buckets = []
    while True:
        counted = with_group_aggregates(members, ["bucket"], bucket_counts)
        candidates = materialize(
            counted.filter("anchors > 0 AND members > 1").drop("members")
        )
        final_buckets.append(candidates.filter(f"NOT ({needs_split})"))
        if candidates.filter(needs_split).isEmpty():
            return union_all(final_buckets)
        members = _split_buckets(
            candidates.filter(needs_split).drop("anchors"), max_edits
        )


def _char_bitmask(column: str) -> Column:
    """Encode a string's characters as a bitmask. An edit sets at most one bit and clears at most one."""
    bit_sql = "shiftleft(1L, ascii(letter) % 64)"
    return F.expr(
        f"aggregate(split({column}, ''), 0L, (bits, letter) -> bits | {bit_sql})"
    )


def find_close_pairs(
    texts: DataFrame, max_edits: int, max_anchors: int = MAX_BUCKET_ANCHORS
) -> DataFrame:
    """Return ``(id_a, id_b, distance)`` for pairs in the same block and within ``max_edits``.

    Each pair has ``id_a < id_b``. ``texts`` needs non-null ``id``, ``block`` and ``text`` columns.
    Splitting cannot separate identical strings, so deduplicate them within each block first.
    """
    with_bitmask = texts.select(
        "id", "block", "text", _char_bitmask("text").alias("letters")
    )
    members = candidate_buckets(with_bitmask, max_edits, max_anchors)
    anchors = members.filter("is_anchor").selectExpr(
        "bucket",
        "block",
        "id AS anchor_id",
        "text AS anchor_text",
        "letters AS anchor_letters",
    )
    probes = members.select("bucket", "is_anchor", *with_bitmask.columns)
    # Anchor pairs appear twice, and most other candidates differ in too many characters. Checking
    # both inside the expression ensures the expensive Levenshtein distance is evaluated last.
    passes_prefilter = F.expr(
        "if(is_anchor, id > anchor_id, id != anchor_id)"
        f" AND bit_count(letters ^ anchor_letters) <= {2 * max_edits}"
    )
    return (
        many_to_many_join(anchors, probes, ["bucket", "block"])
        .select(
            F.least("id", "anchor_id").alias("id_a"),
            F.greatest("id", "anchor_id").alias("id_b"),
            F.when(
                passes_prefilter, F.levenshtein("text", "anchor_text", max_edits)
            ).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )
