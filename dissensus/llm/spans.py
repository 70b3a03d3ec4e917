"""Remove marked word windows from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dissensus.llm.blocks import Block, Blocks
from dissensus.llm.words import Words

_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, spans array<struct<first_word: long, n_words: long>>"
)


def marked_windows(marks: pa.Table) -> np.ndarray:
    """Expand the bitmasks in a block's marks into sorted window start positions."""
    positions = marks["position"].to_numpy()
    masks = marks["mask"].to_numpy()
    bits = range(int(masks.max(initial=1)).bit_length())
    return np.sort(
        np.concatenate([positions[masks >> bit & 1 == 1] + bit for bit in bits])
    )


def remove_marked_windows(blocks: Blocks, marks: DataFrame, window: int) -> DataFrame:
    """Remove the words covered by marked windows. Bit i of a mark's `mask` selects the window at `place` + i.

    Adds `n_words`, `n_removed` and `spans`, the contiguous ranges of removed words, zero-indexed in the original text.
    Each span is removed along with its trailing whitespace. All other formatting is preserved.
    """

    def remove_spans(block: Block, block_marks: pa.Table) -> dict:
        words = Words(block.all_texts)
        starts = marked_windows(block_marks)
        rows = words.owner[starts]
        is_span_start = (np.diff(starts, prepend=-window - 1) > window) | (
            np.diff(rows, prepend=-1) != 0
        )
        runs = zip(
            rows[is_span_start].tolist(),
            starts[is_span_start].tolist(),
            (starts[np.roll(is_span_start, -1)] + window).tolist(),
        )
        cursors = words.text_starts[:-1].tolist()
        text_ends = (words.text_starts[1:] - 1).tolist()
        kept_parts = [[] for _ in cursors]
        spans = [[] for _ in cursors]
        for row, span_start, span_end in runs:
            kept_parts[row].append(words.data[cursors[row] : words.starts[span_start]])
            cursors[row] = (
                words.starts[span_end]
                if span_end < words.bounds[row + 1]
                else text_ends[row]
            )
            spans[row].append((span_start - words.bounds[row], span_end - span_start))
        return {
            "text": [
                b"".join([*parts, words.data[start:end]])
                for parts, start, end in zip(kept_parts, cursors, text_ends)
            ],
            "n_words": words.counts,
            "n_removed": [
                sum(length for _, length in row_spans) for row_spans in spans
            ],
            "spans": spans,
        }

    return blocks.rewrite(marks, remove_spans, _ADDED_COLUMNS_SCHEMA)
