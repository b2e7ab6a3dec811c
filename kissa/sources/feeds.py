"""Read the landed feeds of one folder against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kissa import schemas


class SchemaMismatch(ValueError):
    """A landed feed lacks a declared column."""


def read_feed(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and conform it to the declared schema.

    Columns are matched by name and cast to the declared type; a missing column
    is an error.  Extra landed columns are ignored, and Catalyst prunes the
    columns that no later step reads.
    """
    schema = schema or schemas.FEEDS[name]
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), schema, name)


def conform(df: DataFrame, schema: StructType, name: str = "feed") -> DataFrame:
    """Select the declared columns by name and cast them to their declared types.

    Casts are ANSI casts, so text that is not a valid value of the declared
    type (an order id of ``12.5``, say) fails the job instead of becoming null.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    cols = []
    for field in schema.fields:
        current = df.schema[field.name].dataType
        col = F.col(field.name)
        cols.append(col if current == field.dataType else col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Feeds:
    """The raw feeds of one landing folder, read lazily and once each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.FEEDS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.read(name)
        return self._cache[name]

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)
