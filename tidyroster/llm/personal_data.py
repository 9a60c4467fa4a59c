"""Detect and redact personal data (PII) with weak supervision, using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Labeler
reliability is estimated from their agreement across the corpus, and the resulting soft labels train
the classifier that makes the final prediction. Well-formed emails, IP addresses, card numbers and
international phone numbers are marked *certain* and reported regardless of the classifier's score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyroster.llm import span_labelers
from tidyroster.llm.documents import document_key, join_findings
from tidyroster.llm.span_labelers import PII_PATTERNS
from tidyroster.llm.weak_supervision import fit_weak_classifier
from tidyroster.sources.scratch import materialize

_CONTEXT_CHARACTERS = 40

# Spark indexes into a string by scanning from the start, so texts are split into chunks first.
_CHUNK_CHARACTERS = 2048


def find_personal_data(documents: DataFrame, min_probability: float = 0.6) -> DataFrame:
    """Detect PII and return ``(doc_id, spans)`` for every input row.

    A span is ``(start, end, kind, certain, probability)``, with offsets in code points and an
    exclusive end. Spans are sorted by position. Spans marked ``certain`` may overlap across kinds;
    any other span is dropped if it is contained in another. A null or empty text has no spans.
    Duplicate rows and rows with a null id each get their own result, other columns are ignored,
    and empty input produces no rows.
    """
    joined = documents.select(document_key()).join(
        _find_spans(documents, min_probability), "key", "left"
    )
    return joined.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_personal_data(
    documents: DataFrame, min_probability: float = 0.6
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Texts without spans, including null
    texts, and all other columns are unchanged.
    """
    joined, findings_column = join_findings(
        documents, _find_spans(documents, min_probability)
    )
    text = F.col("text")
    spans = F.col(f"{findings_column}.spans")
    redacted = F.when(F.isnull(spans), text).otherwise(
        _redact_text(text, F.col(f"{findings_column}.cuts"))
    )
    return joined.withColumn("text", redacted).drop(findings_column)


def _find_candidates(documents: DataFrame) -> DataFrame:
    """Return ``(key, shape, kind, start, end, value, before, after)`` for each pattern match."""
    text = F.col("text")
    with_prefilters = documents.select(document_key(), text).withColumns(
        span_labelers.pattern_prefilters(text)
    )
    with_matches = with_prefilters.withColumns(
        {
            f"values{index}": F.when(
                F.col(prefilter), F.regexp_extract_all(text, F.lit(pattern), 0)
            )
            for index, (_, pattern, prefilter, *_) in enumerate(PII_PATTERNS)
        }
    )

    # Splitting on a pattern yields the text between matches, which gives their context and offsets.
    def build_match_struct(index: int) -> Column:
        values = F.col(f"values{index}")
        gaps = F.when(F.size(values) > 0, F.split(text, PII_PATTERNS[index].pattern))
        return F.struct(
            F.lit(index).alias("shape"), values.alias("value"), gaps.alias("gap")
        )

    by_pattern = with_matches.select(
        "key", F.inline(F.array(*map(build_match_struct, range(len(PII_PATTERNS)))))
    )
    next_gaps = F.slice("gap", 2, F.size("gap")).alias("next_gap")
    matches = (
        by_pattern.select(
            "key", "shape", F.posexplode(F.arrays_zip("value", "gap", next_gaps))
        )
        .filter("col.value IS NOT NULL")
        .select(
            "key",
            "shape",
            "pos",
            "col.value",
            (F.length("col.gap") + F.length("col.value")).alias("advance"),
            F.substring("col.gap", -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS).alias(
                "before"
            ),
            F.substring("col.next_gap", 1, 1).alias("after"),
        )
        .distinct()
    )
    offset_window = Window.partitionBy("key", "shape").orderBy("pos")
    return (
        matches.withColumn("end", F.sum("advance").over(offset_window).cast("int"))
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn(
            "kind", F.lit([pattern.kind for pattern in PII_PATTERNS])[F.col("shape")]
        )
        .drop("pos", "advance")
    )


def _find_spans(documents: DataFrame, min_probability: float) -> DataFrame:
    """Return ``(key, spans, cuts)`` for each document with at least one PII span.

    A cut ``(start, end, kind)`` is a range of text to keep and the kind of span that follows it.
    """
    votes = span_labelers.labeler_votes()
    features = span_labelers.candidate_features()
    candidates = materialize(
        _find_candidates(documents)
        .withColumns(votes | features)
        .drop("value", "before", "after")
    )
    classifier = fit_weak_classifier(candidates, list(votes), list(features))

    certain_pattern_ids = [
        index for index, pattern in enumerate(PII_PATTERNS) if pattern.certain
    ]
    is_certain = F.col("shape").isin(certain_pattern_ids) & (F.col("regex_format") == 1)
    span_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), F.desc("certain"), "shape"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        candidates.withColumns(
            {"certain": is_certain, "probability": classifier.probability()}
        )
        .filter(F.col("certain") | (F.col("probability") >= min_probability))
        .withColumn("reached", F.coalesce(max_previous_end, F.lit(0)))
        .filter("certain OR end > reached")
    )
    cut = F.struct(F.col("reached").alias("start"), F.col("start").alias("end"), "kind")
    final_cut = F.expr("struct(max(`end`) AS start, NULL AS `end`, NULL AS kind)")
    span = F.struct("start", "end", "kind", "certain", "probability")
    cuts = F.sort_array(F.collect_list(F.when(F.expr("start >= reached"), cut)))
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans"),
        F.concat(cuts, F.array(final_cut)).alias("cuts"),
    )


def _redact_text(text: Column, cuts: Column) -> Column:
    def redact_chunks(chunks: Column) -> Column:
        def render_segment(cut: Column) -> Column:
            length = F.coalesce(cut["end"], F.length(text)) - cut["start"]
            first_chunk = F.floor(cut["start"] / _CHUNK_CHARACTERS).cast("int")
            chunk_count = F.floor(length / _CHUNK_CHARACTERS).cast("int") + 2
            chunk_text = F.array_join(F.slice(chunks, first_chunk + 1, chunk_count), "")
            segment = chunk_text.substr(cut["start"] % _CHUNK_CHARACTERS + 1, length)
            return F.concat_ws(
                "", segment, F.concat(F.lit("["), F.upper(cut["kind"]), F.lit("]"))
            )

        return F.array_join(F.transform(cuts, render_segment), "")

    # The single-element array makes Spark compute the chunks once per text instead of once per span.
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0)
    return F.transform(F.array(chunks), redact_chunks)[0]
