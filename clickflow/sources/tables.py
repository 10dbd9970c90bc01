"""Reading stored Parquet tables, as a batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.session import new_location


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The current contents of table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder, and read back."""
    location = new_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.parquet(location)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a lone file becomes a one-file glob.

    The stream source watches folders; a single file is given as a glob that
    matches only itself.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files read as an unbounded table.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each batch.
    A schema is required, since an empty folder has none to infer.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
