"""Incrementally update a stored tape and its derived pool speeds as corrections arrive.

After the initial load, both jobs write only the rows a feed changes and read only the buckets
of the affected loans. Either job can be interrupted at any point and safely rerun.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paydown.execution import materialize, run_concurrently, scratch_scope, small_scans
from paydown.functions.parsing import parse_mmyyyy
from paydown.operators.histories import LoanHistories
from paydown.operators.labels import build_labelled_histories
from paydown.operators.pools import actual_pool_speeds, with_actual_speed
from paydown.schemas import (
    LOAN_MONTH_KEYS,
    POOL_KEYS,
    RAW_FIELDS,
    TAPE_UPDATES_SCHEMA,
    WIDE_FIELDS,
    build_columns_ddl,
)
from paydown.sources.keyed_table import BUCKET, BUCKET_PART, IS_DELETED, KeyedTable

_CURRENT_TAPE_SCHEMA = (
    f"{build_columns_ddl(RAW_FIELDS, 'string')}, act_period_dt date, change_type string, "
    "sent_at timestamp, sequence_no bigint"
)
_POOL_SPEEDS_SCHEMA = (
    "year_month string, coupon_bucket double, n_loans bigint, n_prepay bigint, "
    "smm_actual double, cpr_actual double"
)
_HAS_KEY = "loan_id is not null and act_period_dt is not null"
_IS_LAST_IN_MONTH = "next_month is distinct from act_period_dt"


class CurrentTape:
    """The tape as a stored table with one row per loan and month.

    Updates take precedence over tape rows and are ranked by latest ``sent_at``, then highest ID.
    Among tape rows, the last delivered is kept. Precedence is stored with each row, so merges are
    idempotent and order-independent. Rows without a valid key go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.table = KeyedTable(
            spark, f"{folder}/rows", _CURRENT_TAPE_SCHEMA, LOAN_MONTH_KEYS
        )
        self.rejected_updates = KeyedTable(
            spark, f"{folder}/quarantine/updates", TAPE_UPDATES_SCHEMA, ["update_id"]
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return the current rows, with ``change_type`` and the applied update's ``sent_at``."""
        return self.table.read(version).drop("sequence_no")

    def load(self, staged: DataFrame) -> None:
        """Store the staged tape as the initial version. No-op if that version already exists."""
        if self.table.version() >= 0:
            return
        keyed_df = _with_period_date(staged)
        rejected_df = keyed_df.filter(f"not ({_HAS_KEY})").select(staged.columns)
        rejected_df.write.parquet(f"{self._folder}/quarantine/tape", mode="overwrite")
        bucketed_df = self.table.in_buckets(
            _deduplicate_skewed_loans(keyed_df), staged.count()
        )
        deduped_df = _deduplicate_within_buckets(bucketed_df).selectExpr(
            "*",
            "'kept' as change_type",
            "timestamp(null) as sent_at",
            "row_id as sequence_no",
        )
        with small_scans(self._spark):
            self.table.commit(deduped_df, version=0, bucketed=True)

    @scratch_scope()
    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a feed of new and corrected loan-months."""
        if self.table.version() < 0:
            raise ValueError(f"No tape has been loaded into {self._folder}")
        keyed_df = _with_period_date(updates_df)
        rejected_df = keyed_df.filter(f"not ({_HAS_KEY})").distinct()
        run_concurrently(
            self._spark,
            [
                lambda: self.rejected_updates.commit(
                    _align_to_schema(rejected_df, self.rejected_updates)
                ),
                lambda: self._commit_winners(keyed_df.filter(_HAS_KEY)),
            ],
        )

    def _commit_winners(self, updates_df: DataFrame) -> None:
        """Commit the latest update per key if the key is new or it supersedes the stored row."""
        candidates_df = updates_df.drop(*WIDE_FIELDS).withColumnRenamed(
            "update_id", "sequence_no"
        )
        with small_scans(self._spark):
            latest_df = materialize(_deduplicate_by_precedence(candidates_df))
        precedence = F.struct("sent_at", "sequence_no").alias("held")
        # Use a sort-merge join: stored rows compress so well that Spark would broadcast millions.
        stored_df = self.table.read_for(latest_df, span_of="act_period_dt").hint(
            "merge"
        )
        in_tape = F.col("change_type").isin("kept", "updated")
        changes_df = (
            latest_df.join(
                stored_df.select(*LOAN_MONTH_KEYS, precedence, "change_type"),
                LOAN_MONTH_KEYS,
                "left",
            )
            .filter("held is null or struct(sent_at, sequence_no) > held")
            .withColumn("change_type", F.when(in_tape, "updated").otherwise("inserted"))
        )
        self.table.commit(changes_df, n_rows=latest_df.count())


def open_pool_speeds_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the actual pool speeds table. Its version matches the tape version it was built from."""
    return KeyedTable(spark, folder, _POOL_SPEEDS_SCHEMA, POOL_KEYS)


@scratch_scope()
def refresh_pool_speeds(tape: CurrentTape, pools: KeyedTable) -> None:
    """Refresh stored pool speeds to the tape's version by inserting, updating and deleting pools.

    An update can relabel or censor any month of its own loan but cannot affect other loans, so
    the refresh subtracts the affected loans' old counts from the pools and adds their new counts.
    """
    pools_version = pools.version()
    tape_version = tape.table.version()
    if pools_version >= tape_version:
        return
    if pools_version < 0:
        pools.commit(_compute_actual_speeds(tape.read(tape_version)), tape_version)
        return
    deltas_df = _compute_speed_deltas(tape.table, pools_version, tape_version)
    counts_df = (
        pools.read(pools_version)
        .selectExpr(*POOL_KEYS, "n_loans", "n_prepay", "false as is_shift")
        .union(
            deltas_df.selectExpr(
                *POOL_KEYS, "sign * n_loans", "sign * n_prepay", "true"
            )
        )
    )
    has_changed = (
        "sum(if(is_shift, n_loans, 0)) != 0 or sum(if(is_shift, n_prepay, 0)) != 0"
    )
    changed_df = counts_df.groupBy(POOL_KEYS).agg(
        F.sum("n_loans").alias("n_loans"),
        F.sum("n_prepay").alias("n_prepay"),
        F.expr(has_changed).alias("moved"),
    )
    changed_df = with_actual_speed(changed_df.filter("moved"))
    pools.commit(changed_df.withColumn(IS_DELETED, F.col("n_loans") == 0), tape_version)


def compare_pool_speeds(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Full outer join two versions of pool speeds. Missing pools get zero counts and null speed."""

    def add_suffix(pools: DataFrame, suffix: str) -> DataFrame:
        aliases = {"n_loans": "n_loans", "n_prepay": "n_prepay", "cpr_actual": "cpr"}
        return pools.selectExpr(
            *POOL_KEYS, *(f"{old} as {new}_{suffix}" for old, new in aliases.items())
        )

    joined_df = add_suffix(before_df, "before").join(
        add_suffix(after_df, "after"), POOL_KEYS, "full"
    )
    has_changed = "n_loans_before != n_loans_after or n_prepay_before != n_prepay_after"
    count_cols = [name for name in joined_df.columns if name.startswith("n_")]
    return joined_df.fillna(0, count_cols).withColumn("is_changed", F.expr(has_changed))


def _with_period_date(df: DataFrame) -> DataFrame:
    return df.withColumn("act_period_dt", parse_mmyyyy(F.col("act_period")))


def _align_to_schema(df: DataFrame, table: KeyedTable) -> DataFrame:
    """Add any table columns missing from `df` as null string columns."""
    missing_cols = [name for name in table.columns if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("string")))


def _deduplicate_skewed_loans(tape: DataFrame) -> DataFrame:
    """Return rows with a valid key, keeping the last per month for loans too large for one task."""
    histories = LoanHistories.of(tape)
    valid_df = tape.filter(_HAS_KEY)
    if not histories.split_loans:
        return valid_df
    is_skewed = F.col("loan_id").isin(*histories.split_loans)
    skewed = histories.transform(lambda df: df.filter(_HAS_KEY).filter(is_skewed))
    return valid_df.filter(~is_skewed).union(
        _keep_last_row_per_month(skewed).rows.select(tape.columns)
    )


def _deduplicate_within_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Keep the last tape row for each key within its storage bucket."""
    loan_window = Window.partitionBy(BUCKET, BUCKET_PART, "loan_id").orderBy(
        "act_period_dt", "row_id"
    )
    return bucketed_df.withColumn(
        "next_month", F.lead("act_period_dt").over(loan_window)
    ).filter(_IS_LAST_IN_MONTH)


def _keep_last_row_per_month(histories: LoanHistories) -> LoanHistories:
    scanned = histories.scan_loans(next_values={"next_month": F.col("act_period_dt")})
    return scanned.transform(lambda df: df.filter(_IS_LAST_IN_MONTH))


def _deduplicate_by_precedence(df: DataFrame) -> DataFrame:
    """Keep the highest-precedence row per key. Map-side pruning limits skew from hot keys."""
    latest_first = Window.partitionBy(LOAN_MONTH_KEYS).orderBy(
        F.desc("sent_at"), F.desc("sequence_no")
    )
    ranked_df = df.withColumn("place", F.row_number().over(latest_first))
    return ranked_df.filter("place = 1").drop("place")


def _compute_actual_speeds(current_df: DataFrame) -> DataFrame:
    layout = partial(
        LoanHistories.of_unique_months, n_rows=_count_source_file_rows(current_df)
    )
    return actual_pool_speeds(build_labelled_histories(current_df, layout).rows)


def _compute_speed_deltas(table: KeyedTable, old: int, new: int) -> DataFrame:
    """Compute speeds for loans changed between two versions; ``sign`` is -1 before and 1 after."""
    stored_df = table.read_for(table.changed_keys(old, new), old)
    changes_df = table.changes(old, new)
    n_copies = 2 * _count_source_file_rows(stored_df) + _count_source_file_rows(
        changes_df
    )
    # With version and sign columns, a copy is about twice a plain row's size in a slice's sort.
    layout = partial(_build_old_and_new_histories, old=old, n_rows=2 * n_copies)
    versioned_df = stored_df.withColumns(
        {IS_DELETED: F.lit(False), "version": F.lit(old)}
    ).unionByName(changes_df)
    return actual_pool_speeds(
        build_labelled_histories(versioned_df, layout).rows, by=["sign"]
    )


def _build_old_and_new_histories(
    typed: DataFrame, old: int, n_rows: int
) -> LoanHistories:
    """Build two histories per loan: one at version `old` and one with later changes applied.

    The two share most rows, so those rows are duplicated only after the shuffle.
    """
    signs = F.when(F.col("version") == old, F.lit([-1, 1])).otherwise(F.lit([1]))
    key_overrides = {
        "loan_id": F.concat_ws("|", "loan_id", "sign"),
        "row_id": F.col("version"),
    }
    histories = LoanHistories.of_unique_months(typed, n_rows).gathered()
    exploded = histories.transform(
        lambda df: df.withColumn("sign", F.explode(signs)).withColumns(key_overrides)
    )
    return _keep_last_row_per_month(exploded).transform(
        lambda df: df.filter(f"not {IS_DELETED}")
    )


def _count_source_file_rows(df: DataFrame) -> int:
    """Return an upper bound on the row count, read from the input files' Parquet footers."""
    files = df.inputFiles()
    reader = df.sparkSession.read.schema("loan_id string")
    return reader.parquet(*files).count() if files else 0
