"""Partition groups into tiles of bounded size for pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import materialize

TILE_KEY = ("low_block", "high_block")


def replicate_to_tiles(
    df: DataFrame, keys: Sequence[str], cluster_col: str, block_rows: int
) -> DataFrame:
    """Hash each group by ``id`` into blocks of about `block_rows`, and replicate them to tiles.

    Rows with the same `cluster_col` value need not be compared, so a single-cluster group has no
    tiles, and the blocks of a group's largest cluster are paired only with the remaining blocks.
    A tile is identified by `keys` and `TILE_KEY` and contains one or two blocks; ``block`` is the
    row's own block. Rows from different blocks share at most one tile, and rows from the same
    block are compared in that block's diagonal tile.
    """
    cluster_sizes = df.groupBy(*keys, cluster_col).count()
    block_counts = cluster_sizes.groupBy(*keys).agg(
        F.max_by(cluster_col, "count").alias("largest"),
        F.ceil(F.max("count") / block_rows).alias("n_settled"),
        F.ceil((F.sum("count") - F.max("count")) / block_rows).alias("n_open"),
    )
    id_hash = F.xxhash64("id")
    in_largest = F.col(cluster_col) == F.col("largest")
    n_other = F.col("n_open")
    n_largest = F.col("n_settled")
    block = F.when(in_largest, n_other + F.pmod(id_hash, n_largest)).otherwise(
        F.pmod(id_hash, n_other)
    )
    n_partners = F.when(in_largest, n_other).otherwise(n_other + n_largest)
    return (
        df.join(materialize(block_counts.filter(n_other > 0)), list(keys))
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("largest", "n_open", "n_settled", "partner")
    )
