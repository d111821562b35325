"""Goodness of fit between model and actual speeds. Pools are weighted equally, regardless of size.

The number of coupons is unbounded, so the ROC and precision-recall curves use range-partitioned
cumulative sums, like their loan-level counterparts in `curves`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.execution import materialize
from paydown.functions import speeds
from paydown.functions.aggregates import correlation, count_rows
from paydown.functions.parsing import parse_year_month
from paydown.operators.curves import compute_calibration_curve
from paydown.operators.distributions import Distribution
from paydown.operators.ordering import compute_cumulative_counts
from paydown.schemas import POOL_KEYS

MEASURES = ("cpr_model", "cpr_actual", "cpr_error")


def fit_summary(pools: DataFrame) -> DataFrame:
    """Return the pool count, the correlation of model and actual CPR, and their combined range."""
    return pools.agg(
        count_rows().alias("n_pools"),
        correlation("cpr_model", "cpr_actual").alias("pool_correlation"),
        F.min(F.least("cpr_model", "cpr_actual")).alias("cpr_low"),
        F.max(F.greatest("cpr_model", "cpr_actual")).alias("cpr_high"),
    )


def monthly_cpr(pools: DataFrame) -> DataFrame:
    """Return model and actual CPR per month, averaged across coupons."""
    return pools.groupBy(
        parse_year_month(F.col("year_month")).alias("month_start")
    ).agg(
        count_rows().alias("n_pools"),
        F.avg("cpr_model").alias("cpr_model"),
        F.avg("cpr_actual").alias("cpr_actual"),
    )


def error_histogram(pools: DataFrame) -> DataFrame:
    """Return a histogram of pool CPR errors (model minus actual)."""
    return (
        Distribution.of(pools, _compute_cpr_error())
        .histogram()
        .withColumnRenamed("count", "n_pools")
    )


def error_density(pools: DataFrame) -> DataFrame:
    """Return a density estimate of pool CPR errors (model minus actual)."""
    return (
        Distribution.of(pools, _compute_cpr_error())
        .density()
        .withColumnRenamed("place", "cpr_error")
    )


def heatmaps(pools: DataFrame) -> DataFrame:
    """Build month-by-coupon matrices of both CPRs and the error, one row per measure and month.

    ``cells`` is aligned by index with ``coupons`` and contains null where there is no pool.
    """
    duplicate = pools.groupBy(POOL_KEYS).count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"The pool table holds a month twice for coupon {duplicate.coupon_bucket}"
        )
    coupons = pools.select(F.sort_array(F.collect_set("coupon_bucket"))).scalar()
    sparse_row = F.map_from_entries(F.collect_list(F.struct("coupon_bucket", "value")))
    dense_row = F.map_zip_with(
        F.map_from_arrays("coupons", "coupons"), "row", lambda _, __, v: v
    )
    return (
        pools.withColumn("cpr_error", _compute_cpr_error())
        .unpivot(POOL_KEYS, list(MEASURES), "measure", "value")
        .groupBy("measure", "year_month")
        .agg(sparse_row.alias("row"))
        .withColumn("coupons", coupons)
        .select(
            "measure", "year_month", "coupons", F.map_values(dense_row).alias("cells")
        )
    )


def pivot_heatmaps(matrices: DataFrame) -> DataFrame:
    """Pivot the output of `heatmaps` to one column per coupon, such as ``coupon_5_5``."""
    first_row = matrices.select("coupons").first()
    coupon_columns = (
        F.get("cells", index).alias(f"coupon_{coupon}".replace(".", "_"))
        for index, coupon in enumerate(first_row.coupons if first_row else [])
    )
    return matrices.select("measure", "year_month", *coupon_columns)


def roc_curve(pools: DataFrame) -> DataFrame:
    """Compute the ROC curve and AUC for predicting whether a pool has any prepayment.

    Intermediate points between two equal steps are collinear and are dropped.
    """
    outcomes = _build_pool_outcomes(pools)
    threshold_counts = materialize(_compute_threshold_counts(outcomes))
    step = F.struct("negatives", "positives")
    next_rank = F.col("scores_below") + 1
    next_steps = threshold_counts.select(
        next_rank.alias("scores_below"), step.alias("next_step")
    )
    # Keep both endpoints: the highest score explicitly, the lowest because its next step is null.
    is_corner = (next_rank == F.col("scores_total")) | ~step.eqNullSafe(
        F.col("next_step")
    )
    corners = threshold_counts.join(next_steps, "scores_below", "left").filter(
        is_corner
    )
    points = (
        compute_cumulative_counts(corners, "threshold", {"points": count_rows()})
        .join(threshold_counts, "threshold")
        .selectExpr(
            "points_total - points_below as point_no",
            "threshold",
            "false_alarms",
            "hits",
        )
        .union(outcomes.limit(1).selectExpr("0", "null", "0", "0"))
    )
    totals = threshold_counts.selectExpr(
        "sum(positives) as all_positives",
        "sum(negatives) as all_negatives",
        "sum(negatives * (hits - positives / 2)) as area",
    )
    return points.crossJoin(F.broadcast(totals)).select(
        F.col("point_no").cast("int"),
        "threshold",
        F.try_divide("false_alarms", "all_negatives").alias("fpr"),
        F.try_divide("hits", "all_positives").alias("tpr"),
        F.try_divide("area", F.expr("double(all_positives) * all_negatives")).alias(
            "auc"
        ),
    )


def pr_curve(pools: DataFrame) -> DataFrame:
    """Compute precision and recall by ascending threshold, ending with no predicted positives."""
    outcomes = _build_pool_outcomes(pools)
    points = _compute_threshold_counts(outcomes).select(
        F.col("scores_below").cast("int").alias("point_no"),
        "threshold",
        F.try_divide("hits", F.col("hits") + F.col("false_alarms")).alias("precision"),
        F.try_divide("hits", "positives_total").alias("recall"),
    )
    totals = outcomes.agg(
        count_rows().alias("pools"), F.count_distinct("threshold").alias("scores")
    )
    return points.union(
        totals.filter("pools > 0").selectExpr("int(scores)", "null", "1D", "0D")
    )


def calibration(pools: DataFrame) -> DataFrame:
    """Compare the mean score with the fraction of pools with any prepayment, in ten score bins."""
    curve = compute_calibration_curve(
        pools, speeds.pool_event(F.col("smm_actual")), F.col("smm_model")
    )
    return curve.withColumnRenamed("count", "n_pools")


def _compute_cpr_error() -> Column:
    return speeds.cpr_error(F.col("cpr_model"), F.col("cpr_actual"))


def _build_pool_outcomes(pools: DataFrame) -> DataFrame:
    event = speeds.pool_event(F.col("smm_actual"))
    return materialize(
        pools.select(F.col("smm_model").alias("threshold"), event.alias("event"))
    )


def _compute_threshold_counts(outcomes: DataFrame) -> DataFrame:
    """Count true and false positives per distinct score. ``scores_below`` is its 0-based rank."""
    aggregates = {
        "positives": F.expr("count_if(event = 1)"),
        "negatives": F.expr("count_if(event = 0)"),
        "scores": F.max(F.lit(1)),
    }
    return compute_cumulative_counts(outcomes, "threshold", aggregates).withColumns(
        {
            "hits": F.col("positives_total") - F.col("positives_below"),
            "false_alarms": F.col("negatives_total") - F.col("negatives_below"),
        }
    )
