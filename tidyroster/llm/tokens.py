"""Batch encoding of texts to token ids using a ``tokenizers`` vocabulary file.

A byte-level BPE tokenizer never merges across the space that starts a word. Texts are therefore
split at those spaces and each distinct piece is encoded once per task, which produces the same ids
several times faster. Other tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tidyroster.llm.arrays import (
    to_binary_array,
    get_byte_buffer,
    lengths_to_offsets,
    find_run_boundaries,
)

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Maximum total size in bytes of the pieces whose token ids are cached per task.
_REMEMBERED_BYTES = 6 << 20

# Maximum number of uncached pieces concatenated into one tokenizer call.
_PIECES_PER_CALL = 256

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The contents are sent to the tasks, so the file need not exist on the executors.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class TokenEncoder:
    """Encodes texts without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        self.cuts_at_spaces = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
            and not any(
                " " in tok.content or tok.lstrip or tok.rstrip
                for tok in added_tokens.values()
            )
        )

        self._id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._id_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[_SPACE_LEAD_BYTES] = False
        for token_id, token in added_tokens.items():
            self._id_bytes[token_id] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False
        self._pieces = self._piece_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, or an empty array for a null text."""
        texts = texts.fill_null("")
        if not self.cuts_at_spaces:
            return [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]

        data, offsets = get_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        id_buffer, piece_offsets = get_byte_buffer(
            self._look_up(to_binary_array(data, split_offsets))
        )
        text_offsets = piece_offsets[np.searchsorted(split_offsets, offsets)].tolist()
        return [
            id_buffer[start:stop].view(ID_TYPE)
            for start, stop in pairwise(text_offsets)
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, encoding only cache misses.

        The cache keeps the pieces seen first, which tend to be the most frequent.
        """
        num_cached = len(self._pieces)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._pieces, pieces]))
        ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(dict_array.dictionary[num_cached:])]
        )
        num_to_cache = int(
            np.searchsorted(
                get_byte_buffer(dict_array.dictionary)[1][1:], _REMEMBERED_BYTES
            )
        )
        self._pieces, self._piece_ids = (
            dict_array.dictionary[:num_to_cache],
            ids[:num_to_cache],
        )
        return ids.take(dict_array.indices[num_cached:])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode concatenated pieces, then split the ids per piece using token byte lengths."""
        data, offsets = get_byte_buffer(pieces)
        starts = offsets[:-1]
        second_byte = data[np.minimum(starts + 1, offsets[1:] - 1)]
        can_concat = (data[starts] == 0x20) & self._starts_word[second_byte]
        chunk_offsets = offsets[
            find_run_boundaries(
                np.cumsum(~can_concat), np.arange(len(starts)) // _PIECES_PER_CALL
            )
        ]
        texts = (
            data[start:stop].tobytes().decode()
            for start, stop in pairwise(chunk_offsets.tolist())
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, texts)), ID_TYPE)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._id_bytes[ids]), offsets
        )
        return to_binary_array(ids, token_offsets * ID_TYPE.itemsize)
