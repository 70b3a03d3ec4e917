"""Z-score standardisation using the population standard deviation. Constant columns scale to 0.

MLlib's StandardScaler divides by the sample standard deviation, which would shrink every distance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.functions.moments import stable_mean, stable_std
from dissensus.session import collect_summary

# Treat a column as constant if its range is within this tolerance, to avoid amplifying floating-point noise.
_ZERO_TOLERANCE = 1e-13


def _z_score_sql(value: str, mean: str, std: str) -> str:
    return f"coalesce(try_divide(DOUBLE({value}) - {mean}, {std}), 0D)"


def compute_column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute the `means` and `stds` arrays for each group. The columns must not contain nulls."""
    values = [f"DOUBLE({name})" for name in columns]
    stds = (
        F.when(
            F.expr(f"max({value}) - min({value}) > {_ZERO_TOLERANCE}"),
            stable_std(value, weight, sample=False),
        ).otherwise(0.0)
        for value in values
    )
    means = (stable_mean(value, weight) for value in values)
    return df.groupBy(*by).agg(
        F.array(*means).alias("means"), F.array(*stds).alias("stds")
    )


def standardize_per_k(
    df: DataFrame, moments_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Standardise the columns using one row of moments per k. Rows whose k has no moments are dropped."""
    scaled_columns = {
        name: F.expr(_z_score_sql(name, f"means[{index}]", f"stds[{index}]"))
        for index, name in enumerate(columns)
    }
    return (
        df.join(F.broadcast(moments_df), "k")
        .withColumns(scaled_columns)
        .select(*df.columns)
    )


@dataclass(frozen=True)
class Scaling:
    """Fitted means and standard deviations, applicable to any DataFrame that has the columns."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @classmethod
    def fit_vectors(
        cls, df: DataFrame, vector_col: str, columns: Sequence[str]
    ) -> "Scaling":
        """Fit on an array column whose elements correspond to `columns`."""
        values_df = df.select(F.posexplode(vector_col).alias("index", "value"))
        means = [0.0] * len(columns)
        stds = [0.0] * len(columns)
        for index, (mean,), (std,) in compute_column_moments(
            values_df, ["value"], by=["index"]
        ).collect():
            means[index], stds[index] = mean, std
        return cls(tuple(columns), tuple(means), tuple(stds))

    @classmethod
    def fit_per_k(
        cls, df: DataFrame, columns: Sequence[str], weight: str = "1"
    ) -> dict[int, "Scaling"]:
        """Fit a separate `Scaling` for each k."""
        moments = collect_summary(
            compute_column_moments(df, columns, ["k"], weight), "values of k"
        )
        return {
            k: cls(tuple(columns), tuple(means), tuple(stds))
            for k, means, stds in moments
        }

    def sql(self, column: str) -> str:
        """Return the SQL expression that standardises one column."""
        index = self.columns.index(column)
        return _z_score_sql(
            column, f"({self.means[index]!r}D)", f"{self.stds[index]!r}D"
        )

    def of_columns(self, columns: Sequence[str]) -> Column:
        """Return an array of the standardised values of the given columns."""
        return F.expr(f"array({', '.join(map(self.sql, columns))})")

    def of_vector(self, vector_col: str) -> Column:
        """Standardise each element of an array column."""
        means_sql, stds_sql = (
            ", ".join(f"{value!r}D" for value in values)
            for values in (self.means, self.stds)
        )
        element_sql = _z_score_sql(
            "value", f"array({means_sql})[axis]", f"array({stds_sql})[axis]"
        )
        return F.expr(f"transform({vector_col}, (value, axis) -> {element_sql})")
