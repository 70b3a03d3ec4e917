"""Emotion sets encoded as bitmasks, so union and consensus each take a single aggregate.

A mask spans one column per entry in the taxonomy's `parts` and is referenced by its first column's name.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import batched
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from dissensus.taxonomy import Taxonomy

NO_EMOTION = "(none)"

_LOOKUP_BITS = 6


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def emotion_masks(taxonomy: Taxonomy) -> list[Column]:
    """Encode an annotation's selected emotions as the `chosen` bitmask. Only flags equal to 1 count as selected."""

    def pack_flags(names: Sequence[str]) -> Column:
        return F.expr(
            " | ".join(
                f"IF({quoted(name)} = 1, {1 << bit}L, 0L)"
                for bit, name in enumerate(names)
            )
        )

    return [
        pack_flags(names).alias(f"chosen{part}")
        for part, names in taxonomy.parts.items()
    ]


def mask_size(
    mask: str, taxonomy: Taxonomy, subset: Collection[str] | None = None
) -> Column:
    """Count the emotions in a mask, optionally restricted to `subset`."""
    filter_masks = taxonomy.masks(taxonomy.emotions if subset is None else subset)
    return reduce(
        add,
        (
            F.bit_count(F.col(f"{mask}{part}").bitwiseAND(bits))
            for part, bits in filter_masks.items()
        ),
    )


def mask_contains(mask: str, emotion: str, taxonomy: Taxonomy) -> Column:
    """Check whether a mask contains the emotion."""
    return F.expr(
        next(
            f"({mask}{part} & {bit}L) != 0"
            for part, bit in taxonomy.masks([emotion]).items()
            if bit
        )
    )


def label_string(mask: str, taxonomy: Taxonomy) -> Column:
    """Format a mask as emotion names in taxonomy order, such as 'anger, joy'. Nulls are preserved.

    The mask is decoded a few bits at a time using small lookup tables. Testing each bit would make the
    generated code too large for the JVM to compile.
    """
    decoded_chunks = []
    for part, emotions in taxonomy.parts.items():
        for chunk_index, names in enumerate(batched(emotions, _LOOKUP_BITS)):
            subsets = range(1, 2 ** len(names))
            lookup = "\0".join(
                ", ".join(name for bit, name in enumerate(names) if bits >> bit & 1)
                for bits in subsets
            )
            lookup_index = F.expr(
                f"int(({mask}{part} >> {chunk_index * _LOOKUP_BITS}) & {subsets[-1]}) - 1"
            )
            decoded_chunks.append(F.get(F.split(F.lit(lookup), r"\x00"), lookup_index))
    size = mask_size(mask, taxonomy)
    return F.when(size == 0, NO_EMOTION).when(
        size > 0, F.concat_ws(", ", *decoded_chunks)
    )


def vote_counts(labels: Sequence[str]) -> list[Column]:
    """Return one aggregate per label, aliased to its name, counting the annotations that select it."""
    return [
        F.expr(f"count_if({quoted(name)} = 1) AS {quoted(name)}") for name in labels
    ]


def mask_counts(mask: str, taxonomy: Taxonomy) -> Column:
    """Aggregate into a map from each emotion to the number of rows whose mask contains it."""
    counts = (
        F.count_if(mask_contains(mask, name, taxonomy)) for name in taxonomy.emotions
    )
    return F.map_from_arrays(F.lit(list(taxonomy.emotions)), F.array(*counts))


def has_invalid_flag(labels: Sequence[str]) -> Column:
    """Check whether any label flag is null or has a value other than 0 or 1."""
    combined_flags = " | ".join(map(quoted, labels))
    return F.expr(f"NOT (({combined_flags}) >> 1 <=> 0)")
