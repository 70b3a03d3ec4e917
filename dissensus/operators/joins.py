"""Join utilities that handle data skew in the join key."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NUM_SALT_BUCKETS = 16
# The Bloom filter is stored as pages of 64-bit words. Its maximum broadcast size is just under 32 MB.
BLOOM_WORDS_PER_PAGE = 512
MAX_BLOOM_PAGES = 7_500
BLOOM_KEYS_PER_WORD = 4

_MASK_SALT_BUCKETS = 64
_FIELD_BYTES = 8
_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def _get_broadcast_threshold(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(number) * _SIZE_UNITS[unit]


def _measure_table_size(df: DataFrame) -> tuple[int, int]:
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = F.lit(_FIELD_BYTES * len(df.columns))
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_cols), fixed_bytes
    )
    return df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame with a flat schema fits within the session's broadcast threshold.

    File sizes are not a reliable estimate: Parquet can compress a column of repeated strings by 100x.
    """
    threshold = _get_broadcast_threshold(df)
    return threshold > 0 and _measure_table_size(df)[1] <= threshold


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str,
    *,
    spread_by: str,
    small: bool,
) -> DataFrame:
    """Join a lookup table (inner, left or semi), using a broadcast join if `small` and a salted join otherwise.

    Salting hashes `spread_by` to distribute each join key across several tasks. Both sides are shuffled
    right before the join, which also lets adaptive query execution (AQE) split any remaining skewed partitions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if small:
        return df.join(F.broadcast(lookup_df), join_keys, how)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches for the `count` keys.

    Each key sets three bits in one word. Words are packed into pages to minimise broadcast overhead, and
    generated code probes them in place. The false positive rate rises beyond roughly 30 million keys.
    """
    num_words = BLOOM_WORDS_PER_PAGE * min(
        count // (BLOOM_KEYS_PER_WORD * BLOOM_WORDS_PER_PAGE) + 1, MAX_BLOOM_PAGES
    )
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"pmod({key_hash}, {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )

    zeros_df = keys_df.sparkSession.range(num_words).selectExpr(
        "id AS cell", "0L AS bits"
    )
    words_df = (
        zeros_df.union(keys_df.selectExpr(word_index, bitmask))
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
    )
    page_words = F.sort_array(F.collect_list(F.struct("cell", "bits")))["bits"].alias(
        "_cells"
    )
    pages_df = F.broadcast(
        words_df.groupBy(F.expr(f"cell DIV {BLOOM_WORDS_PER_PAGE} AS _page")).agg(
            page_words
        )
    )
    might_contain = F.expr(
        f"{word_index} DIV {BLOOM_WORDS_PER_PAGE} = _page AND (~_cells[int({word_index} % {BLOOM_WORDS_PER_PAGE})] & ({bitmask})) = 0"
    )
    return df.join(pages_df, might_contain, "semi"), df.join(
        pages_df, might_contain, "anti"
    )


def semi_join(df: DataFrame, keys_df: DataFrame, *, spread_by: str) -> DataFrame:
    """Return the rows matching `keys_df`. If the keys can't be broadcast, a Bloom filter reduces the shuffle."""
    num_keys, size_bytes = _measure_table_size(keys_df)
    small = size_bytes <= _get_broadcast_threshold(keys_df)
    candidates_df = df if small else split_by_bloom_filter(df, keys_df, num_keys)[0]
    return lookup_join(
        candidates_df,
        keys_df,
        keys_df.columns,
        "semi",
        spread_by=spread_by,
        small=small,
    ).select(*df.columns)


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    *agg_exprs: Column,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`.

    A window function would move each group into a single partition. Instead, rows are partially aggregated before
    the shuffle, and the results are replicated only to the salt buckets each group uses. AQE can split the join further.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(spread_by), F.lit(_MASK_SALT_BUCKETS))
    )
    agg_df = salted_df.groupBy(*group_cols).agg(
        *agg_exprs, F.expr("bit_or(shiftleft(1L, _salt)) AS _salt")
    )
    if having is not None:
        agg_df = agg_df.filter(having)
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_MASK_SALT_BUCKETS - 1)),
        lambda salt: F.getbit("_salt", salt) == 1,
    )
    return salted_df.join(
        agg_df.withColumn("_salt", F.explode(used_salts)), [*group_cols, "_salt"]
    ).drop("_salt")
