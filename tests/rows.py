"""Build small feed DataFrames from dicts, conforming to the declared feed schemas."""

from __future__ import annotations

from kissa import schemas


def feed(spark, name: str, records: list[dict]):
    schema = schemas.FEEDS[name]
    unknown = {k for r in records for k in r} - set(schema.fieldNames())
    assert not unknown, f"unknown columns {unknown}"
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in records], schema)


# Made-up stores for the tests: an ordinary store, a bank branch outside the marts, one abroad.
STORES = [{"store": "Alpha店", "store_code": 101}, {"store": "Bank店", "store_code": 117},
          {"store": "Abroad", "store_code": 901}]
