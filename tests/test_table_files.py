"""How stored tables are cut into files and read by streams."""

import os

from clickflow.operators.tables import compacted_file_count


def test_rewritten_files_hold_a_bounded_number_of_rows(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    assert compacted_file_count(rows) == 1
    assert compacted_file_count(rows, rows=4) == 3
