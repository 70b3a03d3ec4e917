"""Mix sources by target weight into shards of fixed-length token blocks, using only built-in Spark functions.

1. Each source's documents are concatenated in a seeded random order and packed into numbered blocks.
2. A source is sampled for every slot of every shard, giving each shard multinomial source counts. Sampling is
   without replacement from the source quotas, so the totals across all shards meet the targets exactly.
3. Each source's slots are numbered across shards and mapped to its blocks through a new permutation for each
   epoch. No block repeats until all have been used.
4. The slots are joined to the blocks by source and index.

Tokens are words. All randomness comes from seeded hashes, so results are reproducible regardless of partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dissensus.llm.documents import document_key, is_broadcastable, let, split_words
from dissensus.operators.joins import lookup_join
from dissensus.operators.ranking import add_row_numbers
from dissensus.sources.scratch import materialize_narrow

Weights = Mapping[str | None, float] | Sequence[float]

_SLICE_BITS = 12
_SHARDS_PER_SLICE = 1024
_TICKETS_PER_RUN = 4096
_SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class OutputLayout:
    """Block size, shard size and the random seed that determines the output order."""

    block_tokens: int = 2048
    shard_blocks: int = 256
    seed: int = 42


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a keyed permutation of [0, size) using the swap-or-not shuffle (Hoang et al., 2012)."""

    def shuffle_round(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - current, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), shuffle_round
    )


def _with_offsets(
    df: DataFrame, value_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `value_col` within each source. Each `slice` is summed separately."""
    slice_offset = F.sum("total").over(
        Window.partitionBy("source_number").orderBy("slice")
    ) - F.col("total")
    slice_totals = df.groupBy("source_number", "slice").agg(
        F.sum(value_col).alias("total")
    )
    slice_starts = slice_totals.select(
        "source_number", "slice", slice_offset.alias("offset")
    )
    running_window = (
        Window.partitionBy("source_number", "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(slice_starts, ["source_number", "slice"])
    return joined.withColumn(
        "offset",
        F.col("offset") + F.sum(value_col).over(running_window) - F.col(value_col),
    ).drop("slice")


def _source_weight(weights: Weights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("expected at least one weight, and none below 0")
    if not isinstance(weights, Mapping):
        return F.lit(values)[F.col("source_number") % len(values)]
    weight_exprs = (
        F.when(F.col("origin.source").eqNullSafe(source), value)
        for source, value in zip(weights, values)
    )
    return F.coalesce(*weight_exprs, F.lit(0.0))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target` token count: its weight times a common scale, capped at `max_epochs` epochs."""
    source_sizes = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("corpus", F.lit(0))
    )
    numbered = add_row_numbers(
        source_sizes, ["corpus"], [F.col("origin.source").asc_nulls_last()]
    )
    sources = numbered.select(
        "origin", "source_size", F.col("position").alias("source_number")
    )
    sources = materialize_narrow(sources.withColumn("weight", _source_weight(weights)))

    scale = 0.0
    cap = F.col("source_size") * float(max_epochs)
    while True:
        is_capped = (F.col("weight") > 0) & (scale * F.col("weight") >= cap)
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(scale * F.col("weight"), cap))
        scale = next_scale


class SourceMix:
    """A plan for mixing document sources by weight.

    `weights` is either a mapping from `source` to weight, with missing sources defaulting to 0, or a sequence
    assigned cyclically to the sources in code point order, nulls last. The token budget is `share` times the
    corpus word count and is split by weight. Each source is capped at `max_epochs` times its own size, and the
    excess is redistributed to the others. Each target is rounded down to a whole number of words.

    Texts are packed in full and may span multiple blocks. Null and empty texts contribute no words. A null
    source is treated as a separate source. Every row is a document, even if its id is null or duplicated. Empty
    input returns no rows. Only `doc_id`, `text` and `source` are read, so other column names cannot conflict.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_epochs: float = 3.0,
        layout: OutputLayout = OutputLayout(),
    ):
        self.layout = layout
        # Wrap the source in a struct to make the join key null-safe.
        source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
            "origin"
        )
        self._texts = documents.select(document_key().alias("doc"), source_key, "text")
        word_count = F.size(split_words(F.col("text"))).cast("long")
        doc_sizes = materialize_narrow(
            self._texts.select("doc", "origin", word_count.alias("size"))
        )
        self.sources = _compute_source_targets(doc_sizes, weights, share, max_epochs)
        self._few_sources = is_broadcastable(self.sources)
        hashed_docs = self._with_source(doc_sizes, "origin", "doc").withColumn(
            "draw", F.xxhash64(F.lit(layout.seed), "doc")
        )
        bucketed_docs = hashed_docs.withColumn(
            "slice", F.shiftright("draw", 64 - _SLICE_BITS)
        )
        self._placed = materialize_narrow(
            _with_offsets(bucketed_docs, "size", ["draw", "doc"])
        )

    def _with_source(self, df: DataFrame, join_key: str, spread_by: str) -> DataFrame:
        return lookup_join(
            df,
            self.sources,
            join_key,
            "inner",
            spread_by=spread_by,
            small=self._few_sources,
        )

    def blocks(self) -> DataFrame:
        """Return one row per block (`source_number`, `index`), with its document spans in `pieces`."""
        block_size = self.layout.block_tokens
        doc_blocks = self._placed.filter("size > 0").selectExpr(
            "*",
            f"explode(sequence(offset div {block_size}, (offset + size - 1) div {block_size})) AS index",
        )
        start = F.greatest(F.col("index") * block_size, "offset")
        span = F.struct(
            (start % block_size).alias("at"),
            (
                F.least(
                    (F.col("index") + 1) * block_size, F.col("offset") + F.col("size")
                )
                - start
            ).alias("n_words"),
            (start - F.col("offset")).alias("first_word"),
            "offset",
            "doc",
        )
        return doc_blocks.groupBy("source_number", "index").agg(
            F.collect_list(span).alias("pieces")
        )

    def shard_counts(self) -> DataFrame:
        """Return the `count` of slots allocated to each `source_number` in each `shard`."""
        block_size = self.layout.block_tokens
        full_epochs = "floor(target) div source_size"
        remainder = "floor(target) % source_size"
        quotas = self.sources.filter("source_size > 0").selectExpr(
            "source_number",
            f"({full_epochs}) * ceil(source_size / {block_size}) + ceil(({remainder}) / {block_size}) AS quota",
        )
        chunk_starts = quotas.filter("quota > 0").selectExpr(
            "*", f"explode(sequence(0, quota - 1, {_TICKETS_PER_RUN})) AS start"
        )
        quota_chunks = chunk_starts.selectExpr(
            "source_number AS holder",
            "start",
            f"least(quota - start, {_TICKETS_PER_RUN}) AS tickets",
            f"shiftright(xxhash64(source_number, start), {64 - _SLICE_BITS}) AS slice",
            "0 AS source_number",
        )
        chunk_offsets = _with_offsets(
            quota_chunks, "tickets", ["holder", "start"]
        ).repartition("holder", "start")
        global_indices = chunk_offsets.selectExpr(
            "holder", "explode(sequence(offset, offset + tickets - 1)) AS ticket"
        )
        num_slots = quotas.agg(F.sum("quota")).first()[0] or 1
        slot = permute_index(
            F.col("ticket"), F.lit(num_slots).cast("long"), F.lit(self.layout.seed)
        )
        assignments = global_indices.select(
            F.col("holder").alias("source_number"), slot.alias("slot")
        )
        return assignments.groupBy(
            "source_number", F.expr(f"slot div {self.layout.shard_blocks} AS shard")
        ).count()

    def slots(self) -> DataFrame:
        """Return one row per slot with its `shard`, sort key within the shard (`draw`) and block's `pieces`.

        A source's partial block, if any, comes last in each epoch. Its final slot is truncated to meet the target.
        """
        block_size = self.layout.block_tokens
        seed = F.lit(self.layout.seed)
        counts = materialize_narrow(
            self.shard_counts().withColumn(
                "slice", F.expr(f"shard div {_SHARDS_PER_SLICE}")
            )
        )
        shard_offsets = self._with_source(
            _with_offsets(counts, "count", ["shard"]), "source_number", "shard"
        )
        source_slots = shard_offsets.repartition("source_number", "shard").selectExpr(
            "*",
            "explode(sequence(offset, offset + count - 1)) AS turn",
            f"source_size div {block_size} AS full_blocks",
            f"ceil(source_size / {block_size}) AS blocks",
        )
        epoch = F.expr("turn div blocks")
        step = F.expr("turn % blocks")
        full_blocks = F.col("full_blocks")
        permuted_index = permute_index(
            step, full_blocks, F.xxhash64(seed, "source_number", epoch)
        )
        slot_blocks = source_slots.select(
            "shard",
            F.xxhash64(seed, "source_number", "turn").alias("draw"),
            "origin",
            "source_number",
            epoch.alias("epoch"),
            F.when(step < full_blocks, permuted_index).otherwise(step).alias("index"),
            (
                F.floor("target") - epoch * F.col("source_size") - step * block_size
            ).alias("room"),
        )
        truncated_spans = F.transform(
            F.filter("pieces", lambda span: span["at"] < F.col("room")),
            lambda span: span.withField(
                "n_words", F.least(span["n_words"], F.col("room") - span["at"])
            ),
        )
        return (
            slot_blocks.join(self.blocks(), ["source_number", "index"], "left")
            .withColumn("pieces", truncated_spans)
            .drop("room")
        )

    def taken(self) -> DataFrame:
        """Return the words `taken` per document, with `doc_id`, `size`, `source_size`, source `target` and `source`."""
        spans = self.slots().select("source_number", F.inline("pieces"))
        sampled_counts = spans.groupBy("source_number", "offset", "doc").agg(
            F.sum("n_words").alias("taken")
        )
        return self._placed.join(
            sampled_counts, ["source_number", "offset", "doc"], "left"
        ).select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "origin.source",
        )

    def shards(self) -> DataFrame:
        """Return the mix: one row per `shard` and `slot`, with `source`, `epoch`, `n_tokens`, `doc_ids` and `text`.

        In `text`, words are separated by spaces and documents by newlines.
        """
        slot_cols = ["shard", "draw", "origin", "epoch", "index"]
        spans = self.slots().select(*slot_cols, F.inline("pieces"))
        spans_by_doc = spans.groupBy("doc", "origin", "offset").agg(
            F.collect_list(
                F.struct(
                    "shard", "draw", "epoch", "index", "at", "first_word", "n_words"
                )
            ).alias("uses")
        )

        def extract_spans(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                start = (span["first_word"] + 1).cast("int")
                length = span["n_words"].cast("int")
                return span.withField(
                    "text", F.array_join(F.slice(words, start, length), " ")
                )

            return F.transform("uses", with_text)

        texts = self._texts.dropDuplicates(["doc", "origin"]).join(
            spans_by_doc, ["doc", "origin"]
        )
        span_texts = texts.select(
            "doc.doc_id",
            "origin",
            F.inline(let(split_words(F.col("text")), extract_spans)),
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("at", "doc_id", "text"))
        ).alias("parts")
        packed_slots = (
            span_texts.repartition("shard")
            .groupBy(*slot_cols)
            .agg(F.sum("n_words").alias("n_tokens"), sorted_spans)
        )
        return packed_slots.select(
            "shard",
            (
                F.row_number().over(Window.partitionBy("shard").orderBy(*slot_cols[1:]))
                - 1
            ).alias("slot"),
            "origin.source",
            "epoch",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.array_join("parts.text", "\n").alias("text"),
        )
