"""One row per key, kept up to date from a stream and readable at any time.

Each micro-batch is aggregated on its own and written to a folder of its own, which a replay after
a stop writes anew. The same aggregation over all folders gives each key's row. It must be one that
can be merged, such as a least or greatest row by arrival. The result then doesn't depend on how the
stream is cut or on which file is read first, and no task has to hold the keys of the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession


def follow(stream: DataFrame, states: Callable[[DataFrame], DataFrame], folder: str, checkpoint: str) -> None:
    """Write the ``states`` of each micro-batch's rows, until everything that has landed is read."""
    def write(rows: DataFrame, epoch: int) -> None:
        states(rows).write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")

    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def current(spark: SparkSession, folder: str, schema: str, keys: list[str], row: Column) -> DataFrame:
    """Each key's row over all micro-batches, by the same aggregation; none before the first one."""
    try:
        found = spark.read.schema(schema).parquet(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        found = spark.createDataFrame([], schema)
    return found.groupBy(*keys).agg(row)
