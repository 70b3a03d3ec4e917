"""Partition documents into size-bounded blocks for operators that scan every text several times.

Within a query, the texts are shuffled once and each pass reuses the shuffle output. Only keys and global
positions are exchanged between passes, and each block deduplicates its keys before sending them.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from dissensus.llm.words import encode_utf8, list_array, run_starts
from dissensus.operators.joins import with_group_aggregates
from dissensus.sources.scratch import materialize

BLOCK_BYTES = 4 * 2**20
MAX_FAN_OUT = 2**15
OCCURRENCES = "high long, low long, doc_id long, places array<long>"

_ROW_BYTES = 64
_PARCELS = (
    "block int, sender int, highs array<int>, lows array<int>, counts array<long>"
)


class Block:
    """A block's rows, sorted by doc_id (nulls last) so that every pass sees the same order."""

    def __init__(self, block_id: int, rows: pa.Table):
        self.number = block_id
        self.rows = rows.sort_by([("doc_id", "ascending"), ("draw", "ascending")])
        self.ids = self.rows["doc_id"].drop_null().to_numpy()
        self.all_texts = encode_utf8(self.rows["text"])
        self.texts = self.all_texts[: len(self.ids)]

    def places(self, positions: np.ndarray) -> np.ndarray:
        """Convert block-local positions to global positions in the corpus."""
        return (self.number << 32) + positions


def _pack_messages(
    sender: int, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack key counts into one row per receiver. Key halves are stored separately so repeated values compress."""
    order = np.argsort(receivers, kind="stable")
    block_ids, sizes = np.unique(receivers, return_counts=True)
    return pa.table(
        {
            "block": block_ids.astype(np.int32),
            "sender": np.full(len(block_ids), sender, np.int32),
            "highs": list_array((keys[order] >> 32).astype(np.int32), sizes),
            "lows": list_array(keys[order].astype(np.int32), sizes),
            "counts": list_array(counts[order].astype(np.int64), sizes),
        }
    )


def _unpack_messages(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    highs, lows, counts = (
        pc.list_flatten(parcels[name]).to_numpy()
        for name in ("highs", "lows", "counts")
    )
    return highs.astype(np.uint64) << 32 | lows.view(np.uint32), counts


def _route_keys(sender: int, keys: np.ndarray, fan_out: int, hop: int) -> np.ndarray:
    """Return each key's receiver. Each hop replaces one digit of the sender ID with that digit of the key's shard."""
    stride = fan_out**hop
    return (
        sender
        + (
            (keys >> 32).astype(np.int64) // stride % fan_out
            - sender // stride % fan_out
        )
        * stride
    )


def _answers(parcels: pa.Table, keys: np.ndarray, totals: np.ndarray) -> pa.Table:
    """Build responses giving each sender the total counts of its keys, for totals greater than 1."""
    senders = np.repeat(
        parcels["sender"].to_numpy(), pc.list_value_length(parcels["counts"]).to_numpy()
    )
    is_duplicate = totals > 1
    return _pack_messages(
        parcels["block"][0].as_py(),
        senders[is_duplicate],
        keys[is_duplicate],
        totals[is_duplicate],
    )


def _sum_key_counts(parcels: pa.Table) -> pa.Table:
    keys, counts = _unpack_messages(parcels)
    key_indices = pc.dictionary_encode(keys).indices.to_numpy()
    return _answers(parcels, keys, np.bincount(key_indices, counts)[key_indices])


def _relay_responses(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    keys, _ = _unpack_messages(parcels)
    return _answers(parcels, keys, lookup_corpus_counts(answers, keys))


def _exchange_counts(parcels: DataFrame, fan_out: int, hops: range) -> DataFrame:
    """Route key-count messages through the remaining hops and return the responses."""
    if not hops:
        return parcels.groupBy("block").applyInArrow(_sum_key_counts, _PARCELS)

    def combine_and_forward(messages: pa.Table) -> pa.Table:
        block_id, (keys, counts) = messages["block"][0].as_py(), _unpack_messages(
            messages
        )
        keys, key_indices = np.unique(keys, return_inverse=True)
        return _pack_messages(
            block_id,
            _route_keys(block_id, keys, fan_out, hops[0]),
            keys,
            np.bincount(key_indices, counts),
        )

    responses = _exchange_counts(
        parcels.groupBy("block").applyInArrow(combine_and_forward, _PARCELS),
        fan_out,
        hops[1:],
    )
    return (
        parcels.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(_relay_responses, _PARCELS)
    )


def lookup_corpus_counts(responses: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return the corpus-wide count of each of a block's keys, given its responses from `Blocks.shared_keys`."""
    duplicate_keys, counts = _unpack_messages(responses)
    return np.append(counts, 1)[
        pc.index_in(keys, pa.array(duplicate_keys)).fill_null(-1).to_numpy()
    ]


def _measure(rows: DataFrame) -> tuple[int, int, int]:
    """Estimate the bytes of the distinct rows (by `draw`), of all duplicates, and of the largest set of duplicates.

    All columns are included because a worker loads them all. Fixed-width columns are estimated without being read.
    """
    flat_cols = [
        F.col(field.name)
        for field in rows.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    nested_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    values = flat_cols + [F.col(name).cast("string") for name in nested_cols]
    row_size = sum(
        (F.zeroifnull(F.octet_length(value)) for value in values),
        F.lit(_ROW_BYTES).cast("long"),
    )
    sized_rows = rows.select("draw", row_size.alias("size"))
    sizes_by_hash = sized_rows.groupBy("draw").agg(
        F.max("size").alias("once"), F.expr("sum(size) - max(size) AS repeats")
    )
    return sizes_by_hash.agg(
        *map(F.zeroifnull, (F.sum("once"), F.sum("repeats"), F.max("repeats")))
    ).first()


def _primary_block(num_blocks: int) -> Column:
    """Map the row hash (`draw`) to a block ID, preserving hash order."""
    return F.shiftright(F.shiftright("draw", 31) * num_blocks, 32).cast("int")


def _spread_duplicates_to_overflow(
    rows: DataFrame, num_primary: int, num_overflow: int
) -> DataFrame:
    """Assign one row per hash to its primary `block` and distribute the duplicates across the overflow blocks.

    Overflow blocks follow the primary blocks, so the first copy keeps its position in corpus order. Duplicate rows
    are indistinguishable, so they are given IDs and materialized to keep the assignment stable across task retries.
    """
    rows_with_id = materialize(rows.withColumn("copy", F.monotonically_increasing_id()))
    with_first_id = with_group_aggregates(
        rows_with_id, ["draw"], F.min("copy").alias("first"), spread_by="copy"
    )
    overflow_block = num_primary + F.pmod(F.hash("copy"), F.lit(num_overflow))
    block = F.when(
        F.col("copy") == F.col("first"), _primary_block(num_primary)
    ).otherwise(overflow_block)
    return with_first_id.select(*rows.columns, block.alias("block"))


class Blocks:
    """Documents partitioned into blocks of about `block_bytes` by a hash of ID and text (the `draw` column).

    If one row's duplicates exceed the block size, all duplicates go to overflow blocks, which costs an extra shuffle.
    """

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        self._names = documents.columns
        self._own_names = [
            name.lower() if name.lower() in ("doc_id", "text") else f"carried_{index}"
            for index, name in enumerate(documents.columns)
        ]
        rows = (
            documents.toDF(*self._own_names)
            .withColumn("doc_id", F.col("doc_id").cast("long"))
            .withColumn("draw", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1))
        )
        distinct_bytes, duplicate_bytes, max_duplicate_bytes = _measure(rows)
        shuffle_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.count = max(
            (distinct_bytes + duplicate_bytes) // block_bytes + 1, shuffle_partitions
        )
        # Salt buckets needed to keep a digest's rows per task within the fan-out, given one row per block and digest.
        self.heats = math.ceil(self.count / MAX_FAN_OUT)
        if max_duplicate_bytes > block_bytes:
            num_overflow = duplicate_bytes // block_bytes
            self._rows = _spread_duplicates_to_overflow(
                rows, self.count - num_overflow, num_overflow
            )
        else:
            self._rows = rows.withColumn("block", _primary_block(self.count))

    def scan(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block."""
        return self._rows.groupBy("block").applyInArrow(
            lambda key, rows: func(Block(key[0].as_py(), rows)), schema
        )

    def meet(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with `messages` on `block` and apply `func` to each block and its messages."""
        cogrouped = self._rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, rows, received: func(Block(key[0].as_py(), rows), received),
            schema,
        )

    def shared_keys(self, key_func: Callable[[Block], np.ndarray]) -> DataFrame:
        """Return messages giving each block the corpus-wide counts of its 64-bit keys that occur more than once.

        Per-block counts are sharded by the upper half of the key and summed, with as many shards as blocks. With
        more than `MAX_FAN_OUT` blocks, they are routed over several hops and partially aggregated at each one, so
        that no task sends or receives more than `MAX_FAN_OUT` messages.
        """
        num_hops = max(1, math.ceil(math.log(self.count, MAX_FAN_OUT)))
        fan_out = math.ceil(self.count ** (1 / num_hops))

        def count_keys(block: Block) -> pa.Table:
            keys, counts = np.unique(key_func(block), return_counts=True)
            return _pack_messages(
                block.number, _route_keys(block.number, keys, fan_out, 0), keys, counts
            )

        return _exchange_counts(
            self.scan(count_keys, _PARCELS), fan_out, range(1, num_hops)
        )

    def rewrite(
        self,
        markers: DataFrame,
        edit_func: Callable[[Block, pa.Table], dict],
        added_ddl: str,
    ) -> DataFrame:
        """Return the documents with the `text` and `added_ddl` columns that `edit_func` computes for a block's rows.

        Each marker is routed to the block encoded in its `place`, with a block-local `position`. Null texts stay null.
        """
        added_schema = StructType.fromDDL(added_ddl)
        retained_cols = {
            alias: name
            for alias, name in zip(self._own_names, self._names)
            if name.lower() not in added_schema.names
        }
        schema = StructType([*self._rows.select(*retained_cols).schema, *added_schema])
        arrow_schema = to_arrow_schema(schema)

        def apply_edits(block: Block, block_markers: pa.Table) -> pa.Table:
            edited_cols = edit_func(block, block_markers)
            original_text = block.rows["text"]
            text = pc.if_else(
                original_text.is_null(),
                original_text,
                pa.array(edited_cols["text"], pa.binary()).view(pa.string()),
            )
            columns = {name: block.rows[name] for name in retained_cols} | {
                "text": text
            }
            return pa.table(edited_cols | columns, arrow_schema)

        return self.meet(with_block_position(markers), apply_edits, schema).toDF(
            *retained_cols.values(), *added_schema.names
        )


def with_block_position(markers: DataFrame) -> DataFrame:
    """Split each global position (`place`) into its `block` and block-local `position`."""
    columns = {
        "block": F.shiftright("place", 32).cast("int"),
        "position": F.col("place") % 2**32,
    }
    return markers.withColumns(columns).drop("place")


def build_occurrences(
    high: np.ndarray,
    low: np.ndarray,
    ids: np.ndarray,
    places: np.ndarray,
    rank: np.ndarray,
) -> pa.Table:
    """Build input rows for `find_duplicate_positions` from a block's 128-bit digests, given in ascending `rank`.

    Each digest gets one row holding its positions of minimum rank. Its other positions are marked as duplicates
    locally and emitted as one row per document, without a digest, so a frequent passage cannot skew a single task.
    """
    order = np.argsort(high, kind="stable")
    is_run_start = run_starts(high[order], low[order])
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_run_start][np.cumsum(is_run_start) - 1]

    def group_positions(
        indices: np.ndarray, group_keys: np.ndarray, high: np.ndarray, low: pa.Array
    ) -> pa.Table:
        _, starts, sizes = np.unique(
            group_keys[indices], return_index=True, return_counts=True
        )
        first_rows = indices[starts]
        positions = places[indices[np.argsort(group_keys[indices], kind="stable")]]
        return pa.table(
            {
                "high": high[first_rows],
                "low": low.take(first_rows),
                "doc_id": ids[first_rows],
                "places": list_array(positions, sizes),
            }
        )

    is_duplicate = rank > rank[first_indices]
    candidates = group_positions(
        np.flatnonzero(~is_duplicate), first_indices, high, pa.array(low)
    )
    return pa.concat_tables(
        [
            candidates,
            group_positions(
                np.flatnonzero(is_duplicate),
                ids,
                places,
                pa.nulls(len(low), pa.int64()),
            ),
        ]
    )


def mark_duplicates(
    occurrences: DataFrame, order_by: Sequence[str], heats: int
) -> DataFrame:
    """Mark a row as a duplicate, by setting `low` to null, if a row earlier in `order_by` has the same digest.

    Each digest's rows are first ranked in parallel within `heats` salt buckets, and only the top rows are compared.
    Marked rows are partitioned by position, so they are evenly distributed regardless of digest or document.
    """
    first_position = F.col("places")[0]
    salts_by_stage = (
        [[F.pmod(F.xxhash64(first_position), F.lit(heats))], []] if heats > 1 else [[]]
    )
    for salt_cols in salts_by_stage:
        rekeyed = occurrences.withColumn(
            "high", F.when(F.isnull("low"), first_position).otherwise(F.col("high"))
        )
        rank = F.rank().over(
            Window.partitionBy("high", "low", *salt_cols).orderBy(*order_by)
        )
        occurrences = rekeyed.withColumn("low", F.when(rank == 1, F.col("low")))
    return occurrences


def find_duplicate_positions(
    occurrences: DataFrame, order_by: Sequence[str], heats: int
) -> DataFrame:
    """Return the global position (`place`) of each duplicate, whether already marked or found by `mark_duplicates`."""
    duplicates = mark_duplicates(occurrences, order_by, heats).where("low IS NULL")
    return duplicates.withColumn("place", F.explode("places")).drop(
        "high", "low", "doc_id", "places"
    )
