"""Helpers for reporting job metrics and summary tables."""

import logging

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dissensus.session import collect_summary, create_small_dataframe
from dissensus.sources.output import Output


def observed(df: DataFrame, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an Observation that collects a `rows` count and `metrics` during the write, avoiding a second pass."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows"), *metrics), observation


def report(
    log: logging.Logger, heading: str, summary: DataFrame, output: Output, name: str
) -> None:
    """Write a summary as a single CSV file, sorted by all columns, and log it."""
    rows = collect_summary(summary, f"rows of {name}")
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    output.csv.store(
        name, create_small_dataframe(output.spark, rows, summary.schema).coalesce(1)
    )
    log.info(
        "%s\n%s",
        heading,
        pd.DataFrame(rows, columns=summary.columns).to_string(index=False),
    )
