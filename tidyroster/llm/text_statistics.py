"""Language-independent, document-level text statistics."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.llm.arrays import (
    to_list_array,
    find_run_boundaries,
    split_batches_by_bytes,
)
from tidyroster.llm.words import Words, ngram_hashes

_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(0x80, 0x100)),
)
_NGRAM_SIZES = (1, 2, 5)

# One statistic per byte class and per n-gram size, plus nine word-level statistics.
NUM_STATISTICS = len(_BYTE_CLASSES) + len(_NGRAM_SIZES) + 9


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, statistics)`` with ``NUM_STATISTICS`` finite values per document.

    All values are 0 for a null or empty text.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            matrix = _compute_statistics(Words(batch["text"]))
            statistics = to_list_array(
                np.full(len(batch), NUM_STATISTICS), matrix.ravel()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(process_batches, "doc_id bigint, statistics array<double>")


def _compute_statistics(words: Words) -> np.ndarray:
    num_texts = len(words.counts)
    word_rows = np.repeat(np.arange(num_texts), words.counts)

    def mean_per_word(values: np.ndarray, rows: np.ndarray = word_rows) -> np.ndarray:
        return np.bincount(rows, values, num_texts) / np.maximum(words.counts, 1)

    lengths = words.ends - words.starts
    hashes = words.hashes()
    log_lengths = np.log(lengths)
    mean_log_length = mean_per_word(log_lengths)
    bigram_rows, bigram_starts = words.windows(2)
    ngram_counts = {
        ngram_size: _count_ngrams(words, hashes, ngram_size)
        for ngram_size in _NGRAM_SIZES
    }
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, *ngram_counts[1])
    first_bytes = words.data[words.starts]

    ratios = [
        *_byte_class_ratios(words),
        *(mean_per_word(counts - 1, rows) for rows, counts in ngram_counts.values()),
        top_word_counts / np.maximum(words.counts, 1),
        mean_per_word(hashes[bigram_starts] == hashes[bigram_starts + 1], bigram_rows),
        mean_per_word(lengths <= 3),
        mean_per_word(lengths >= 20),
        mean_per_word((first_bytes >= ord("A")) & (first_bytes <= ord("Z"))),
        mean_per_word(words.data[words.ends - 1] == ord(".")),
        np.maximum(mean_per_word(log_lengths**2) - mean_log_length**2, 0),
    ]
    # The square root stabilizes the variance across small and large ratios.
    return np.column_stack([np.log1p(words.counts), mean_log_length, *np.sqrt(ratios)])


def _byte_class_ratios(words: Words) -> np.ndarray:
    """Return, for each byte class, the fraction of each text's bytes in that class."""
    num_classes = len(_BYTE_CLASSES) + 1
    text_sizes = np.diff(words.bounds)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(class_bytes)] = class_id
    class_ids = np.frombuffer(
        words.data.tobytes().translate(byte_to_class.tobytes()), np.uint8
    )
    bins = np.repeat(np.arange(len(text_sizes)) * num_classes, text_sizes) + class_ids
    return (
        np.bincount(bins, minlength=len(text_sizes) * num_classes)
        .reshape(-1, num_classes)
        .T[1:]
        / text_sizes
    )


def _count_ngrams(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and occurrence count of each distinct word n-gram in each text."""
    rows, starts = words.windows(ngram_size)
    ngrams = (ngram_hashes(hashes, ngram_size)[starts] >> np.uint64(24)).view(np.int64)
    keys = np.sort(rows << 40 | ngrams)
    bounds = find_run_boundaries(keys)
    return keys[bounds[:-1]] >> 40, np.diff(bounds)
