"""Tests for table maintenance: inserts, updates, deletes, interrupted commits and reruns."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from paydown.execution import ROWS_PER_SLICE_SETTING, create_local_dataframe
from paydown.operators.pools import actual_pool_speeds
from paydown.plans.maintenance import (
    CurrentTape,
    refresh_pool_speeds,
    open_pool_speeds_table,
)
from paydown.queries.sql import load_query
from paydown.sources.keyed_table import KeyedTable
from paydown.sources.tables import TableReader
from tests.building import collect_column, make_loan_month, make_tape
from tests.comparing import assert_same_rows, run_sql
from tests.measuring import measured
from tests.stopping import Stopped, stop_before_commit


def test_keyed_table_matches_reference_dict_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k string, v int", ["k"])
    rng, expected_versions = Random(0), [{}]
    assert table.version() == -1 and table.read().isEmpty()
    for version in range(8):
        keys = rng.sample([*"abcd", None], 3)
        changes = [(key, version, rng.random() < 0.3) for key in keys]
        table.commit(
            create_local_dataframe(
                spark, changes, "k string, v int, is_deleted boolean"
            )
        )
        merged = expected_versions[-1] | {
            key: None if deleted else v for key, v, deleted in changes
        }
        expected_versions.append({key: v for key, v in merged.items() if v is not None})

    assert [
        dict(table.read(version).collect()) for version in range(-1, 8)
    ] == expected_versions
    assert len(list((tmp_path / "snapshots").iterdir())) == 2
    assert table.changed_keys(after=5, through=7).count() == 6
    with pytest.raises(ValueError, match="at version 7"):
        table.commit(table.read(), version=7)

    obsolete_dirs = table.obsolete_folders(oldest_needed=6)
    referenced_files = " ".join(table.read(6).inputFiles() + table.read(7).inputFiles())
    assert len(obsolete_dirs) == 7
    assert not any(
        path.removeprefix("file:") in referenced_files for path in obsolete_dirs
    )

    assert (
        KeyedTable.open(spark, str(tmp_path)).expire(oldest_needed=6) == obsolete_dirs
    )
    assert table.obsolete_folders(oldest_needed=6) == obsolete_dirs
    assert (
        table.expire(oldest_needed=6) == table.obsolete_folders(oldest_needed=6) == []
    )
    assert [
        dict(table.read(version).collect()) for version in (6, 7)
    ] == expected_versions[-2:]


def test_single_loan_lookup_prunes_tape_files(spark, medium_folder, tmp_path):
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE_SETTING, 2_000)
    reader = TableReader(session, medium_folder)
    tape = CurrentTape(session, str(tmp_path))
    tape.load(reader.loan_tape())
    tape.merge(reader.tape_updates())
    tape_df = tape.table.read()
    (loan_id,) = tape_df.filter("change_type = 'updated'").select("loan_id").first()

    loan_df = tape.table.read_for(
        create_local_dataframe(session, [[loan_id], [None]], "loan_id string")
    )
    assert_same_rows(loan_df, tape_df.filter(F.col("loan_id") == loan_id))
    assert session.read.parquet(*loan_df.inputFiles()).count() < tape_df.count() / 10


def test_merge_handles_split_out_of_order_replayed_and_interrupted_feeds(
    spark, awkward_folder, tmp_path
):
    reader = TableReader(spark, awkward_folder)
    tape = CurrentTape(spark, str(tmp_path / "tape"))
    pools = open_pool_speeds_table(spark, str(tmp_path / "pools"))
    updates_df = reader.tape_updates()
    is_late = F.dayofmonth("sent_at") > 2
    tape.load(reader.loan_tape())
    refresh_pool_speeds(tape, pools)
    initial_rows = tape.read().toArrow()

    with stop_before_commit(), pytest.raises(Stopped):
        tape.merge(updates_df)
    assert_same_rows(tape.read(), initial_rows)

    tape.merge(updates_df.filter(is_late))
    refresh_pool_speeds(tape, pools)
    tape.merge(updates_df.filter(~is_late))
    tape.merge(updates_df)
    tape.load(reader.loan_tape())
    for _ in range(2):
        refresh_pool_speeds(tape, pools)

    assert_same_rows(
        tape.read(), run_sql(awkward_folder, load_query("upsert_tape_updates"))
    )
    assert tape.table.changed_keys(after=2, through=3).isEmpty()
    rebuilt_pools = open_pool_speeds_table(spark, str(tmp_path / "rebuilt"))
    refresh_pool_speeds(tape, rebuilt_pools)
    assert_same_rows(pools.read(), rebuilt_pools.read())


def test_update_moves_row_between_pools_and_invalid_keys_are_quarantined(
    spark, tmp_path
):
    tape = CurrentTape(spark, str(tmp_path))
    pools = open_pool_speeds_table(spark, str(tmp_path / "pools"))
    updates_df = make_tape(
        spark,
        [make_loan_month("A", "12022", orig_rate="7"), make_loan_month("A", "never")],
    )
    updates_df = updates_df.selectExpr(
        "*", "row_id as update_id", "timestamp'2026-04-01' as sent_at"
    )
    with pytest.raises(ValueError, match="No tape"):
        tape.merge(updates_df)

    tape.load(
        make_tape(
            spark, [make_loan_month("A", "012022"), make_loan_month(None, "012022")]
        )
    )
    refresh_pool_speeds(tape, pools)
    for _ in range(2):
        tape.merge(updates_df)
    refresh_pool_speeds(tape, pools)

    assert pools.read(0).collect() == [("2022-01", 6.0, 1, 0, 0, 0)]
    assert pools.read().collect() == [("2022-01", 7.0, 1, 0, 0, 0)]
    assert tape.rejected_updates.read().select("act_period").collect() == [("never",)]
    assert spark.read.parquet(str(tmp_path / "quarantine" / "tape")).first().row_id == 1


def get_partition_sizes(df):
    return collect_column(df.groupBy(F.spark_partition_id()).count(), "count")


def make_year_of_loans(n_loans):
    return [
        make_loan_month(str(n // 12), f"{n % 12 + 1:02}2022")
        for n in range(12 * n_loans)
    ]


def test_load_bounds_partition_size_and_keeps_last_row_for_hot_key(
    finely_sliced, tmp_path
):
    hot_key_rows = [
        make_loan_month("7", "32022", current_upb=str(n)) for n in range(600)
    ]
    tape = CurrentTape(finely_sliced, str(tmp_path))
    with patch.object(tape.table, "commit", wraps=tape.table.commit) as commit_spy:
        tape.load(
            make_tape(finely_sliced, make_year_of_loans(100) + hot_key_rows).coalesce(1)
        )

    partition_sizes = get_partition_sizes(commit_spy.call_args.args[0])
    assert (
        sum(partition_sizes) == tape.read().count() == 1_200
        and max(partition_sizes) <= 300
    )
    hot_key_df = tape.read().filter("loan_id = '7' and act_period_dt = '2022-03-01'")
    assert collect_column(hot_key_df, "current_upb") == ["599"]


def test_pool_speed_refresh_bounds_partition_size(finely_sliced, tmp_path):
    tape = CurrentTape(finely_sliced, str(tmp_path / "tape"))
    pools = open_pool_speeds_table(finely_sliced, str(tmp_path / "pools"))
    tape.load(make_tape(finely_sliced, make_year_of_loans(100)))
    with patch(
        "paydown.plans.maintenance.actual_pool_speeds", wraps=actual_pool_speeds
    ) as speeds_spy:
        refresh_pool_speeds(tape, pools)

    partition_sizes = get_partition_sizes(speeds_spy.call_args.args[0])
    assert sum(partition_sizes) == 1_200 and max(partition_sizes) <= 300
    assert collect_column(pools.read(), "n_loans") == [100] * 12


def make_update_feed(spark, rows, day=1):
    sent_at_expr = f"timestamp'2026-04-{day:02}' as sent_at"
    return make_tape(spark, rows).selectExpr("*", "row_id as update_id", sent_at_expr)


@pytest.mark.parametrize("n_restated", [0, 600])
def test_load_shuffles_each_row_once(finely_sliced, tmp_path, n_restated):
    tape = CurrentTape(finely_sliced, str(tmp_path))
    rows = make_year_of_loans(100) + [make_loan_month("7", "032022")] * n_restated
    with measured(finely_sliced) as metrics:
        tape.load(make_tape(finely_sliced, rows))
    assert len(rows) <= metrics.rows_shuffled < 1.1 * len(rows)
    assert tape.read().count() == 1_200


def test_merge_and_refresh_shuffle_affected_loan_histories_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    tape = CurrentTape(session, str(tmp_path / "tape"))
    pools = open_pool_speeds_table(session, str(tmp_path / "pools"))
    tape.load(make_tape(session, make_year_of_loans(100)))
    refresh_pool_speeds(tape, pools)

    with measured(session) as merge_metrics:
        tape.merge(
            make_update_feed(
                session, [make_loan_month(str(n), "122022", True) for n in range(100)]
            )
        )
    with measured(session) as refresh_metrics:
        refresh_pool_speeds(tape, pools)
    assert (
        0 < merge_metrics.rows_shuffled < 600
        and 1_200 <= refresh_metrics.rows_shuffled < 1_800
    )
    assert collect_column(pools.read(), "n_prepay", "year_month") == [0] * 10 + [100, 0]


def test_incremental_refresh_matches_rebuild_with_dirty_data_and_multiple_commits(
    spark, tmp_path
):
    tape = CurrentTape(spark, str(tmp_path / "tape"))
    pools, rebuilt_pools = (
        open_pool_speeds_table(spark, str(tmp_path / name)) for name in "ab"
    )
    # The IDs and malformed values are synthetic. Every row is duplicated, including its row_id.
    loan_ids = ["", "A", "A|1", "A|-1", "B", "C", None]
    tape_df = make_tape(
        spark,
        [
            make_loan_month(loan_id, f"0{m}2022", m == 3)
            for loan_id in loan_ids
            for m in (1, 2, 3, 4, "x")
        ],
    )
    tape.load(tape_df.union(tape_df))
    refresh_pool_speeds(tape, pools)
    assert collect_column(pools.read(), "n_loans") == [6] * 4

    first_batch = [
        make_loan_month("", "032022", product="ARM"),
        make_loan_month("A", "022022", payoff=True),
        make_loan_month("A|1", "012022", orig_rate=None),
        make_loan_month("A|1", "052022", product=None),
        make_loan_month("B", "022022", orig_rate="7"),
    ]
    for day, batch in enumerate(
        [first_batch * 2, [make_loan_month("B", "022022", orig_rate="5")], []], 1
    ):
        tape.merge(make_update_feed(spark, batch, day))
    deletes_df = tape.table.read().filter("loan_id = 'C' and act_period = '022022'")
    tape.table.commit(deletes_df.withColumn("is_deleted", F.lit(True)))
    for table in (pools, rebuilt_pools):
        refresh_pool_speeds(tape, table)

    assert_same_rows(pools.read(), rebuilt_pools.read())
    assert sorted(pool[:4] for pool in pools.read().collect()) == [
        ("2022-01", 6.0, 5, 2),
        ("2022-02", 5.0, 1, 1),
        ("2022-02", 6.0, 4, 3),
        ("2022-03", 6.0, 4, 0),
        ("2022-04", 6.0, 5, 0),
    ]


def test_empty_tape_accepts_empty_feed_then_insert(spark, tmp_path):
    tape = CurrentTape(spark, str(tmp_path / "tape"))
    pools = open_pool_speeds_table(spark, str(tmp_path / "pools"))
    tape.load(make_tape(spark, []))
    refresh_pool_speeds(tape, pools)
    for batch in ([], [make_loan_month("A", "012022")]):
        tape.merge(make_update_feed(spark, batch))
        refresh_pool_speeds(tape, pools)
        assert pools.read().count() == len(batch)
