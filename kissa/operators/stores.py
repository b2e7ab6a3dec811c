"""The store dimension: name to code and code to name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class StoreDim:
    """Store names and codes. Spark broadcasts the table or not by its measured size."""

    def __init__(self, stores: DataFrame):
        self.df = stores.select("store", "store_code")

    def code_of(self, df: DataFrame, name_col: str = "store", out: str = "store_code") -> DataFrame:
        """Add ``out``: the code whose name equals ``name_col`` exactly, else null."""
        dim = self.df.select(F.col("store").alias("_dim_name"), F.col("store_code").alias(out))
        return df.join(dim, df[name_col] == dim["_dim_name"], "left").drop("_dim_name")

    def name_of(self, df: DataFrame, code_col: str = "store_code", out: str = "store") -> DataFrame:
        """Add ``out``: the canonical name of ``code_col``, else null."""
        dim = self.df.select(F.col("store_code").alias("_dim_code"), F.col("store").alias(out))
        return df.join(dim, df[code_col] == dim["_dim_code"], "left").drop("_dim_code")

    def unmapped(self, df: DataFrame, name_col: str = "store") -> DataFrame:
        """Distinct non-null names with no exact match in the dimension."""
        dim = self.df.select(F.col("store").alias("_dim_name"))
        names = df.select(F.col(name_col).alias("store")).where(F.col("store").isNotNull()).distinct()
        return names.join(dim, names["store"] == dim["_dim_name"], "left_anti")


# Store codes kept by the store marts: above 0, below 500, without the two bank branches.
MART_MIN_CODE = 0
MART_MAX_CODE = 500
MART_EXCLUDED_CODES = (117, 120)
# Store codes kept by the published order and profile tables: below 500.
PUBLISHED_MAX_CODE = 500


def in_mart_scope(code) -> "F.Column":
    c = F.col(code) if isinstance(code, str) else code
    return (c > MART_MIN_CODE) & (c < MART_MAX_CODE) & ~c.isin(*MART_EXCLUDED_CODES)
