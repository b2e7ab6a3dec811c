"""Combining per-key results from several inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_on_keys(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Full outer combination of inputs that are each unique on ``keys``.

    Equivalent to chained full outer joins on ``keys`` but planned as one
    union and one aggregation: a single shuffle, with partial aggregation,
    instead of one sort-merge join per input.  A value column absent from
    an input is null for that input's keys.
    """
    value_cols: list[str] = []
    for frame in frames:
        value_cols += [c for c in frame.columns if c not in keys and c not in value_cols]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in value_cols])
