"""Test that cumulative counts over distinct values run in tasks of bounded size."""

from pyspark.sql import functions as F

from paydown import execution
from paydown.operators.ordering import compute_cumulative_counts


def test_cumulative_counts_split_single_file_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(execution, "SMALL_SCAN_BYTES", 2**13)
    writer = spark.range(0, 20_000, 1, 1).write.option(
        "parquet.block.row.count.limit", 500
    )
    writer.parquet(str(tmp_path / "values"))
    df = spark.read.parquet(str(tmp_path / "values")).withColumn(
        "task", F.spark_partition_id()
    )

    counts = compute_cumulative_counts(
        df, "id", {"n": F.count("*"), "task": F.sum("task")}
    ).toPandas()
    assert len(counts) == 20_000 and counts.n_below.equals(counts.id)
    assert counts.task.value_counts().max() <= 2_500
