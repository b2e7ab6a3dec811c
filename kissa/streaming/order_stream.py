"""Daily visits maintained over order files arriving as a stream.

Of the rows that repeat an order the first by arrival counts: archive files by name, then the live
sheet. Files may be read in any order, so each order's state is its first row by that position and
not by the time of reading. A repeated order thus never counts twice, a copy that names another
store gives way when the first row turns up later, and a late order lands on its own, earlier day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kissa import schemas
from kissa.operators.ordering import ARRIVAL
from kissa.operators.stores import StoreDim
from kissa.plans.orders import ORDER_KEY, daily_visits, typed_orders
from kissa.streaming.keyed_state import current, follow

STATE = ("connected_id string, order_id bigint, ordered_at timestamp_ntz, "
         "first struct<_src:int,_file:string,line_no:bigint,store:string>")


def stream_daily_visits(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                        stores: StoreDim, files_per_batch: int = 1) -> DataFrame:
    """Run the stream over everything landed so far, then return daily visits of all orders."""
    stream = (spark.readStream.schema(schemas.DRINK_ORDERS).option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    first = F.min(F.struct(*ARRIVAL, "store")).alias("first")
    follow(stream, lambda rows: typed_orders(rows).groupBy(*ORDER_KEY).agg(first), state_root, checkpoint)
    orders = current(spark, state_root, STATE, ORDER_KEY, F.min("first").alias("first"))
    return daily_visits(stores.code_of(orders.select(*ORDER_KEY, "first.store"), "store"))
