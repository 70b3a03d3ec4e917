"""Aggregation of examples into cells: one row per cluster and predictor combination, with a count as `weight`.

The predictors are derived from three valence counts, the number of disputed emotions and one flag.
This gives fewer than 10,000 combinations regardless of the number of comments, and their counts are
sufficient statistics for every classifier. The examples are therefore scanned once, and all training,
cross-validation and scoring starts from the cells.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dissensus.defaults import PREDICTORS
from dissensus.operators.splits import EXAMPLE_KEY
from dissensus.session import collect_summary
from dissensus.sources.scratch import materialize

MAX_CELLS = 500_000

Key = tuple[int | None, ...]


@dataclass(frozen=True)
class CellSummary:
    """Summary of a group of cells: its clusters and their sizes, largest first, and its non-constant predictors."""

    clusters: tuple[int, ...]
    sizes: tuple[int, ...]
    predictors: tuple[str, ...]


def count_cells(examples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate examples into cells, or roll up finer-grained cells, grouped by `group_cols`."""
    weight = F.sum("weight") if "weight" in examples.columns else F.count("*")
    return examples.groupBy(*group_cols, "cluster", *PREDICTORS).agg(
        weight.alias("weight")
    )


def cells_and_test_rows(
    examples: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialise the train and test cells and the individual test rows in a single pass over the examples."""
    is_test = F.col("split") == "test"
    masked = examples.withColumns(
        {name: F.when(is_test, F.col(name)) for name in EXAMPLE_KEY}
    )
    aggregated = materialize(count_cells(masked, [*group_cols, *EXAMPLE_KEY]))
    return materialize(count_cells(aggregated, group_cols)), aggregated.filter(is_test)


def leave_each_fold_out(cells: DataFrame) -> DataFrame:
    """Build the cross-validation training cells for each `fold` by aggregating all other folds."""
    folds = F.collect_set("fold").over(Window.partitionBy("k"))
    with_other_folds = cells.withColumn("others", F.array_remove(folds, F.col("fold")))
    return count_cells(
        with_other_folds.withColumn("fold", F.explode("others")), ["k", "fold"]
    )


def matches_group_key(group_cols: Sequence[str], key: Key) -> Column:
    """Return a null-safe predicate matching rows whose `group_cols` equal `key`."""
    return F.expr(
        " AND ".join(
            f"{name} <=> {'NULL' if value is None else value}"
            for name, value in zip(group_cols, key)
        )
    )


def digest_per_k(cells: DataFrame) -> dict[int, int]:
    """Compute an order-independent checksum of the cells for each k."""
    digests = cells.groupBy("k").agg(F.bit_xor(F.xxhash64(*cells.columns)))
    return dict(collect_summary(digests, "values of k"))


def summarize_cells(
    cells: DataFrame, group_cols: Sequence[str]
) -> dict[Key, CellSummary]:
    """Summarise each group of cells, raising ValueError if any group exceeds `MAX_CELLS`."""
    per_cluster = cells.groupBy(*group_cols, "cluster").agg(
        F.sum("weight").alias("size"),
        F.count("*").alias("cells"),
        *(F.expr(f"array(min({name}), max({name})) AS {name}") for name in PREDICTORS),
    )
    groups: dict[Key, list] = {}
    for row in sorted(
        collect_summary(per_cluster, "clusters"),
        key=lambda row: (-row.size, row.cluster),
    ):
        groups.setdefault(tuple(row[name] for name in group_cols), []).append(row)
    if any(sum(row.cells for row in rows) > MAX_CELLS for rows in groups.values()):
        raise ValueError(
            f"the predictors take over {MAX_CELLS} combinations of values; bin them first"
        )
    return {
        key: CellSummary(
            clusters=tuple(row.cluster for row in rows),
            sizes=tuple(row.size for row in rows),
            predictors=tuple(
                name
                for name in PREDICTORS
                if len({x for row in rows for x in row[name]}) > 1
            ),
        )
        for key, rows in groups.items()
    }
