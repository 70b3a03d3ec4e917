"""A size-bounded Bloom filter that lets a scan skip keys that a downstream exact join would drop."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 2**22

# Each key sets three bits in one 64-bit cell. Its low bits select the cell, and 6-bit fields at these offsets
# select the bits.
_BIT_OFFSETS = (40, 46, 52)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter with no false negatives. The false positive rate degrades beyond about 30 million keys."""

    cells: Broadcast

    @classmethod
    def of(cls, df: DataFrame, key_col: str, keys_per_cell: int = 1) -> "KeyFilter":
        """Build the filter with Spark from a column of 64-bit hashes. The filter takes at most 32 MB."""
        n_cells = min(2 ** (df.count() // keys_per_cell).bit_length(), MAX_CELLS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({key_col}, {shift}) & 63))"
            for shift in _BIT_OFFSETS
        )
        grouped_by_cell = df.groupBy(F.expr(f"{key_col} & {n_cells - 1} AS cell"))
        cell_masks = grouped_by_cell.agg(
            F.expr(f"bit_or({mask_sql}) AS bits")
        ).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(cells.view(np.uint64)))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (keys >> shift & 63) for shift in _BIT_OFFSETS]
        )
        cells = self.cells.value
        return np.flatnonzero(
            cells[keys.view(np.int64) & (len(cells) - 1)] & masks == masks
        )
