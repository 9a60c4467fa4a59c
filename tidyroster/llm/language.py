"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary of its most frequent words. A text is compressed
with every dictionary and assigned the language with the smallest output. If the runner-up is nearly
as small, the text is rejected as mixed-language, in an unknown language or too short to classify.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyroster.llm.arrays import split_batches_by_bytes
from tidyroster.sources.scratch import materialize

UNDETERMINED = "und"

# With dictionaries of the default size, a model is at most 32 MB.
MAX_LANGUAGES = 512

# Oversample by this many hashes so that random variation does not underfill even a small sample.
_EXTRA_SAMPLES = 64

# Compress in blocks; otherwise a long text would act as its own dictionary.
_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 6
_MIN_MATCH_LENGTH = 4

# Appended to each block. Without it, short texts would be stored raw and all languages would tie.
_PADDING = bytes(64)

# Longer words, as in scripts without spaces, are split into dictionary entries of this size.
_ENTRY_BYTES = 24

_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Raw compression dictionaries by language, with the most frequent language first."""

    dictionaries: Mapping[str, bytes]


def _distinct_words(text: str) -> Iterable[bytes]:
    """Return distinct lowercase words without ASCII digits or punctuation; duplicates add no signal."""
    return dict.fromkeys(text.lower().encode().translate(_LETTERS_ONLY).split())


def train_language_model(
    labelled_df: DataFrame,
    *,
    sample_documents: int = 2_000,
    dictionary_bytes: int = 65_536,
) -> LanguageModel:
    """Build a dictionary for each ``lang`` that has at least one word of ``text``.

    Training samples the ``sample_documents`` distinct texts with the smallest hashes per language.
    Rows with a null in either column are skipped. If no usable rows remain, the model has no
    languages.
    """
    hashed_docs = (
        labelled_df.select("lang", "text")
        .dropna()
        .withColumn("draw", F.xxhash64("text"))
    )
    hashes = materialize(hashed_docs.select("lang", "draw"))
    counts = materialize(
        hashes.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    languages = counts.orderBy(F.desc("texts"), "lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    hash_rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = sample_smallest_hashes(hashes, counts, sample_documents).withColumn(
        "place", hash_rank
    )
    sampled_hashes = ranked.filter(F.col("place") <= sample_documents)
    hash_cutoffs = materialize(
        sampled_hashes.groupBy("lang").agg(F.max("draw").alias("last"))
    )
    sample = (
        hashed_docs.join(F.broadcast(hash_cutoffs), "lang")
        .filter("draw <= last")
        .distinct()
    )

    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    top_words = (
        sample.mapInArrow(
            _extract_dictionary_entries, "lang string, words array<binary>"
        )
        .select("lang", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("place", F.row_number().over(frequency_window))
        .withColumn("filled", F.sum(F.length("word") + 1).over(frequency_window))
        .filter(F.col("filled") < dictionary_bytes)
    )
    # References to the end of a dictionary are the cheapest, so the most frequent words go last.
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")), asc=False)[
        "word"
    ]
    words_by_lang = dict(top_words.groupBy("lang").agg(sorted_words).collect())
    trained_langs = (row.lang for row in languages if row.lang in words_by_lang)
    return LanguageModel(
        {lang: b" ".join([b"", *words_by_lang[lang], b""]) for lang in trained_langs}
    )


def sample_smallest_hashes(
    hashes: DataFrame, counts: DataFrame, sample_size: int
) -> DataFrame:
    """Return about ``2 * sample_size`` of each language's smallest distinct hashes ``(lang, draw)``.

    ``counts (lang, texts)`` holds approximate distinct counts for up to ``MAX_LANGUAGES`` languages.
    Hashes are uniform, so a filter finds the smallest and no task has to rank a whole language.
    """
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts")
    candidates = hashes.join(F.broadcast(counts), "lang").filter(
        expected_rank <= 2 * sample_size + _EXTRA_SAMPLES
    )
    return candidates.select("lang", "draw").distinct()


def _extract_dictionary_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def tokenize(text: str) -> list[bytes]:
        return [
            word[start : start + _ENTRY_BYTES]
            for word in _distinct_words(text)
            for start in range(0, len(word), _ENTRY_BYTES)
        ]

    for batch in split_batches_by_bytes(batches):
        words = pa.array(
            map(tokenize, batch["text"].to_pylist()), pa.list_(pa.binary())
        )
        yield pa.record_batch({"lang": batch["lang"], "words": words})


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH_LENGTH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _classify_text(
    text: str | None,
    compressors: Mapping[str, Callable[[bytes], bytes]],
    min_margin: float,
) -> tuple[str, float, float, bool]:
    if not compressors or not any(map(str.isalpha, text or "")):
        return UNDETERMINED, 0.0, 0.0, True
    data = b" ".join([b"", *_distinct_words(text), b""])
    blocks = [
        data[start : start + _BLOCK_BYTES] + _PADDING
        for start in range(0, len(data), _BLOCK_BYTES)
    ]
    sizes = {
        lang: sum(map(len, map(compress, blocks)))
        for lang, compress in compressors.items()
    }
    best_lang, *other_langs = sorted(sizes, key=sizes.get)
    margin = 1 - sizes[best_lang] / sizes[other_langs[0]] if other_langs else 1.0
    score = margin / (margin + min_margin) if margin else 0.0
    return best_lang, score, margin, margin < min_margin


def predict_language(
    text: Column | str, model: LanguageModel, min_margin: float = 0.01
) -> Column:
    """Predict each text's overall language as a struct ``(lang_pred, score, margin, rejected)``.

    ``margin`` is the best dictionary's relative size reduction over the runner-up, or 1 if the model
    has one language. Texts with a margin below ``min_margin`` are rejected. ``score`` ranges from 0
    to 1 and crosses 0.5 at that threshold. Ties go to the more frequent language, with margin 0. A
    text that is null or has no letters is ``und`` and rejected, as is every text if the model is empty.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in model.dictionaries.items()
        }
        field_names = ["lang_pred", "score", "margin", "rejected"]
        result_type = pa.struct(
            zip(field_names, [pa.string(), pa.float64(), pa.float64(), pa.bool_()])
        )
        for texts in batches:
            yield pa.array(
                [
                    _classify_text(value.as_py(), compressors, min_margin)
                    for value in texts
                ],
                result_type,
            )

    return F.arrow_udf(predict_batches, _PREDICTION_SCHEMA)(text)


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields per row, keeping duplicates and null ids."""
    prediction = predict_language("text", model, min_margin).alias("verdict")
    return documents.select("doc_id", prediction).select("doc_id", "verdict.*")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Filter out rows that ``predict_language`` rejects, without a shuffle; other rows are unchanged."""
    return documents.filter(~predict_language("text", model, min_margin)["rejected"])
