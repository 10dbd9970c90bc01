"""Small models as constants inside expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, kind: str) -> Column:
    """``values`` as one constant ``array<kind>``, which the optimizer folds before the job starts."""
    text = ",".join(map(str, values))
    return F.split(F.lit(text), ",").cast(f"array<{kind}>") if text else F.array().cast(f"array<{kind}>")
