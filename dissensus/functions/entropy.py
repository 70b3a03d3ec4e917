"""Entropy expressions in bits, rounded to seven decimal places."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTROPY_PLACES = 7


def _round_entropy(entropy: Column) -> Column:
    # F.round would allocate a BigDecimal per row. abs prevents floating-point error from producing negative zero.
    scale = 10.0**ENTROPY_PLACES
    return F.abs(F.rint(entropy * scale)) / scale


def _log2_or_zero(count: Column) -> Column:
    return F.log2(F.greatest(count, F.lit(1)))


def uniform_entropy(num_outcomes: Column) -> Column:
    """Return the entropy of a uniform distribution, or 0 if there are no outcomes."""
    return _round_entropy(_log2_or_zero(num_outcomes))


def shannon_entropy(counts: Sequence[Column]) -> Column:
    """Compute Shannon entropy from counts. Zero counts are ignored, and a zero total returns 0."""
    total = F.greatest(reduce(add, counts, F.lit(0)), F.lit(1))
    weighted_log_sum = reduce(
        add, (count * _log2_or_zero(count) for count in counts), F.lit(0.0)
    )
    return _round_entropy(F.log2(total) - weighted_log_sum / total)
