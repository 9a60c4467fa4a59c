"""A size-bounded Bloom filter, built with Spark and queried on executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 16 MB. Additional keys only raise the false positive rate.
MAX_CELLS = 1 << 21
_CELLS_PER_KEY = 8

# Each key sets three bits in one 64-bit cell. These shifts extract the bit positions from the key.
_BIT_SHIFTS = (1, 7, 13)
_CELL_SHIFT = 19


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter over 64-bit hashes."""

    cells: np.ndarray

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test membership deterministically, with no false negatives and few false positives."""
        keys = keys.view(np.int64)
        cells = self.cells[(keys >> _CELL_SHIFT) & (len(self.cells) - 1)]
        found = cells != 0
        keys, cells = keys[found], cells[found]
        found[found] = np.all(
            [(cells >> ((keys >> shift) & 63)) & 1 for shift in _BIT_SHIFTS], 0
        )
        return found


def build_key_filter(keys: DataFrame) -> KeyFilter:
    """Build a Bloom filter from a single-column table of ``bigint`` hashes, scanning it twice."""
    num_cells = min(MAX_CELLS, 1 << (_CELLS_PER_KEY * keys.count()).bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_cells = (
        keys.toDF("key")
        .groupBy(
            F.shiftright("key", _CELL_SHIFT).bitwiseAND(num_cells - 1).alias("cell")
        )
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return KeyFilter(cells)
