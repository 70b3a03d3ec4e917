"""Means and standard deviations that are bitwise reproducible regardless of row order.

A floating-point sum depends on the order in which partial sums are merged, which varies between runs.
In clustering, that noise would change tie-breaking and make identical points compare unequal, so these
aggregates use fixed-point summation. They take SQL expression strings, such as column names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COARSE, _FINE = f"{2**20}D", f"{2**34}D"
_ZERO_TOLERANCE = 1e-12


def _stable_sum_sql(term: str) -> str:
    """Build SQL that sums each term's coarse and fine parts as integer-valued doubles, which add exactly.

    This is much cheaper than decimal arithmetic. Totals above 2^33 remain accurate but are no longer exact.
    """
    coarse = f"rint({term} * {_COARSE})"
    fine = f"rint(({term} * {_COARSE} - {coarse}) * {_FINE})"
    return f"((sum({coarse}) + sum({fine}) / {_FINE}) / {_COARSE})"


def stable_sum(value: str) -> Column:
    return F.expr(_stable_sum_sql(value))


def stable_mean(value: str, weight: str = "1") -> Column:
    """Compute the frequency-weighted mean. If all values are equal, return exactly that value."""
    mean = f"{_stable_sum_sql(f'{weight} * {value}')} / sum({weight})"
    return F.expr(f"IF(min({value}) = max({value}), min({value}), {mean})")


def stable_std(value: str, weight: str = "1", *, sample: bool) -> Column:
    """Compute the standard deviation: exactly 0 for constant values, and null for a sample of size 1."""
    total = _stable_sum_sql(f"{weight} * {value}")
    sum_squares = _stable_sum_sql(f"{weight} * {value} * {value}")
    sum_squared_deviations = (
        f"greatest({sum_squares} - {total} * {total} / sum({weight}), 0D)"
    )
    dof = f"sum({weight}) - {int(sample)}"
    return F.expr(
        f"sqrt(try_divide(IF(min({value}) = max({value}), 0D, {sum_squared_deviations}), {dof}))"
    )


def snap_to_zero(value: Column) -> Column:
    """Set a proportion or coefficient to 0 if it is within floating-point tolerance of zero."""
    return F.when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)
