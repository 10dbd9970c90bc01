from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq


def load_rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def spark_bag(df) -> Counter:
    return as_bag(tuple(r) for r in df.collect())


def product_names(tables: str) -> dict:
    return {r["product_id"]: r["product_name"] for r in load_rows(tables, "products")}
