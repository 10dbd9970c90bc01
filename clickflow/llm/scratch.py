"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickflow.session import new_location


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read back.

    Cuts the lineage and keeps costly columns from being computed twice; the
    files outlive any executor.
    """
    path = new_location(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
