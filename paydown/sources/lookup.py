"""A write-once table for key lookups, stored as Parquet partitioned by hash bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import (
    broadcast_stored,
    materialize,
    scratch_folder,
    compute_slice_count,
)

_BUCKET_COLUMN = "lookup_bucket"


class LookupTable:
    """Stores about `n_rows` rows in a scratch folder for key lookups with `read_for`."""

    def __init__(self, rows: DataFrame, key: str, n_rows: int):
        spark = rows.sparkSession
        self._key = key
        self._bucket = F.pmod(
            F.xxhash64(key), F.lit(compute_slice_count(spark, n_rows))
        )
        folder = scratch_folder(spark, "lookup")
        bucketed = rows.withColumn(_BUCKET_COLUMN, self._bucket)
        # Unlike a repartition, this lets Spark split the bucket of a hot key.
        writer = bucketed.hint("rebalance", _BUCKET_COLUMN).write
        writer.parquet(folder, mode="append", partitionBy=_BUCKET_COLUMN)
        self._stored = spark.read.schema(bucketed.schema).parquet(folder)

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the non-null keys in `keys_df`, scanning only their buckets."""
        lookup_df = materialize(keys_df.select(self._key).distinct())
        target_buckets = [
            bucket for (bucket,) in lookup_df.select(self._bucket).distinct().collect()
        ]
        pruned = self._stored.filter(F.col(_BUCKET_COLUMN).isin(target_buckets)).drop(
            _BUCKET_COLUMN
        )
        return pruned.join(broadcast_stored(lookup_df), self._key, "semi")
