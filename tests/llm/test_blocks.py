"""Tests that blocks stay near their target size regardless of row contents or duplicates."""

import pyarrow as pa
import pytest

from dissensus.llm.blocks import Blocks
from tests.llm.corpus import documents, generate_text

BLOCK_BYTES = 30_000


def assert_block_sizes_bounded(df) -> None:
    def measure_block(block) -> pa.Table:
        return pa.table({"rows": [len(block.rows)], "size": [block.rows.nbytes]})

    block_stats = (
        Blocks(df, BLOCK_BYTES).scan(measure_block, "rows long, size long").collect()
    )
    assert sum(block.rows for block in block_stats) == df.count()
    assert max(block.size for block in block_stats) < 2 * BLOCK_BYTES


@pytest.mark.parametrize(
    "repeated",
    [(7, generate_text(7, 20)), (None, generate_text(7, 20))],
    ids=["with_id", "without_id"],
)
def test_heavily_duplicated_row_does_not_skew_blocks(spark, as_if_large, repeated):
    assert_block_sizes_bounded(
        documents(
            spark, [(n, generate_text(n, 20)) for n in range(2000)] + [repeated] * 1000
        )
    )


@pytest.mark.parametrize(
    "carried",
    ["repeat('x', 600)", "struct(array(repeat('x', 600)))", "map(1, repeat('x', 600))"],
)
def test_block_size_includes_wide_passthrough_columns(spark, carried):
    assert_block_sizes_bounded(
        spark.range(2000).selectExpr(
            "id AS doc_id", "'short' AS text", f"{carried} AS wide"
        )
    )
