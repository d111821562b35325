"""Deterministic sampling of the staged tape by seeded hash, independent of storage order."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paydown.execution import broadcast_if_small
from paydown.functions.aggregates import count_rows

DEFAULT_FRACTION = 0.03
DEFAULT_SEED = 42

CELL_BITS = 12
MAX_RANKED_ROWS = 1_000_000


def sample_rows(
    staged: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    max_ranked_rows: int = MAX_RANKED_ROWS,
) -> DataFrame:
    """Sample exactly `fraction` of each quarter's rows (rounded half to even), without replacement.

    Selects the rows with the lowest seeded hashes in each quarter. To avoid sorting a whole
    quarter, a histogram narrows down the cutoff hash until few enough rows remain to rank.

    Row sampling leaves gaps in loan histories, which biases labels, age and burnout computed
    downstream. `sample_loans` avoids this.
    """
    _validate_fraction(fraction)
    if fraction >= 1:
        return staged
    # The hash is one-to-one on 64-bit integers, so there are no collisions between rows.
    hashed_df = staged.withColumn("lot", F.xxhash64(F.lit(seed), "row_id"))
    quarter_window = Window.partitionBy("file_quarter")
    sample_size = F.bround(
        F.sum("n_rows").over(quarter_window) * F.lit(Decimal(str(fraction)))
    ).cast("bigint")

    candidates_df = hashed_df.select(
        "file_quarter", "lot", F.lit(None).cast("bigint").alias("rank")
    )
    for shift_bits in range(64 - CELL_BITS, 0, -CELL_BITS):
        candidates_df = candidates_df.withColumn(
            "cell", F.shiftright("lot", shift_bits)
        )
        bins_df = candidates_df.groupBy("file_quarter", "rank", "cell").agg(
            count_rows().alias("n_rows")
        )
        rank_offset = F.sum("n_rows").over(quarter_window.orderBy("cell")) - F.col(
            "n_rows"
        )
        bins_df = bins_df.withColumn(
            "rank", F.coalesce("rank", sample_size) - rank_offset
        )
        cutoff_bins_df = broadcast_if_small(bins_df.filter("rank between 1 and n_rows"))
        candidates_df = candidates_df.drop("rank").join(
            cutoff_bins_df.drop("n_rows"), ["file_quarter", "cell"]
        )
        if cutoff_bins_df.filter(F.col("n_rows") > max_ranked_rows).isEmpty():
            break

    ranked_df = candidates_df.withColumn(
        "place", F.row_number().over(quarter_window.orderBy("lot"))
    )
    cutoffs_df = ranked_df.filter("place = rank").select(
        "file_quarter", F.col("lot").alias("last_lot")
    )
    sampled_df = hashed_df.join(broadcast_if_small(cutoffs_df), "file_quarter").filter(
        "lot <= last_lot"
    )
    return sampled_df.select(staged.columns)


def sample_loans(
    staged: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each loan with probability `fraction`, keeping its full history.

    Selection depends only on the hashed loan ID, so it is stable as months and loans are added.
    """
    _validate_fraction(fraction)
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "loan_id"), 11) / 2.0**53
    )
    return staged.filter(F.isnotnull("loan_id") & (uniform_hash < fraction))


def _validate_fraction(fraction: float) -> None:
    if not fraction > 0:
        raise ValueError(f"The sample fraction must be above 0, not {fraction}")
