"""Test that streaming jobs produce the same tables for any batching and recover from crashes."""

import datetime as dt
import math
import shutil
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paydown import schemas
from paydown.execution import create_local_dataframe
from paydown.models.scoring import LogisticModel, Term
from paydown.queries.sql import load_query
from paydown.sources.staged import load_staged
from paydown.sources.tables import TableReader
from paydown.streaming import jobs
from paydown.streaming.jobs import read_parquet_stream, get_table_path
from paydown.streaming.prices import keep_monthly_prices
from paydown.streaming.tape import keep_labels, keep_pool_payoffs, stage_lines
from paydown.streaming.updates import keep_activity, keep_loan_status, score_updates
from tests.building import make_loan_month, month, rates, make_tape
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import stop_after_commit, stop_before_commit


class MicroBatchRunner:
    """Run a job one micro-batch at a time, restarting it from its checkpoint for each batch."""

    def __init__(self, folder, schema, make_job):
        self._inbox = folder / "inbox"
        self.output = str(folder / "output")
        self._schema = schema
        self._make_job = make_job
        self._numbers = count()

    def send(self, batch_df, inject_failure=None):
        """Process a batch and return the output table. `inject_failure` fails the first attempt."""
        batch_df.coalesce(1).write.parquet(str(self._inbox / str(next(self._numbers))))
        stream = read_parquet_stream(
            batch_df.sparkSession, str(self._inbox), self._schema
        )
        if inject_failure:
            failing_job = self._make_job(stream, self.output)
            with inject_failure(), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                failing_job.catch_up()
        job = self._make_job(stream, self.output)
        job.catch_up()
        return job.read()


def make_sent_at(day, hour=12):
    return dt.datetime(2026, 4, day, hour, tzinfo=dt.UTC)


def make_update_feed(spark, *messages):
    """Build a DataFrame of tape updates from (update_id, sent_at, raw fields) tuples."""
    fields = schemas.RAW_FIELDS + schemas.WIDE_FIELDS
    rows = (
        (update_id, sent_at, *map(row.get, fields))
        for update_id, sent_at, row in messages
    )
    return create_local_dataframe(spark, rows, schemas.TAPE_UPDATES_SCHEMA)


def test_lines_are_staged_once_and_can_be_loaded(spark, awkward_folder, tmp_path):
    lines_df = TableReader(spark, awkward_folder).tape_lines()
    runner = MicroBatchRunner(tmp_path, schemas.TAPE_LINES_SCHEMA, stage_lines)
    runner.send(lines_df.filter("line_id >= 1000"))
    staged_df = runner.send(lines_df.filter("line_id < 1000"))

    assert_same_rows(staged_df, run_sql(awkward_folder, load_query("staged_lines")))
    loaded_df = load_staged(spark, get_table_path(runner.output)).rows
    assert_same_rows(loaded_df, staged_df.withColumnRenamed("line_id", "row_id"))


def test_late_rows_update_and_delete_labels(spark, tmp_path):
    runner = MicroBatchRunner(tmp_path, schemas.LOAN_TAPE_SCHEMA, keep_labels)

    def send_and_get_labels(first_id, rows, inject_failure=None):
        output_df = runner.send(make_tape(spark, rows, first_id), inject_failure)
        return sorted(
            (row.act_period_dt.month, row.y_next) for row in output_df.collect()
        )

    initial_rows = [
        make_loan_month("A", "012022"),
        make_loan_month("A", "062022", True),
        make_loan_month("A", "072022"),
    ]
    assert send_and_get_labels(0, initial_rows) == [(1, 1), (6, 0), (7, 0)]
    earlier_payoff = [make_loan_month("A", "032022", True)]
    assert send_and_get_labels(10, earlier_payoff, stop_before_commit) == [
        (1, 1),
        (3, 1),
    ]
    rows_around_cutoff = [
        make_loan_month("A", "042022"),
        make_loan_month("A", "082022"),
    ]
    assert send_and_get_labels(20, rows_around_cutoff, stop_after_commit) == [
        (1, 1),
        (3, 0),
        (4, 1),
    ]


def test_streamed_labels_equal_batch_labels(finely_sliced, awkward_folder, tmp_path):
    staged_df = TableReader(finely_sliced, awkward_folder).loan_tape()
    runner = MicroBatchRunner(tmp_path, schemas.LOAN_TAPE_SCHEMA, keep_labels)
    for batch_id in range(3):
        output_df = runner.send(
            staged_df.filter(F.pmod(F.hash("row_id"), F.lit(3)) == batch_id)
        )
    assert_same_rows(
        output_df, run_sql(awkward_folder, load_query("prepayment_labels"))
    )


@pytest.mark.parametrize("stop", [stop_before_commit, stop_after_commit])
def test_payoffs_are_counted_exactly_once_after_crash(spark, tmp_path, stop):
    runner = MicroBatchRunner(tmp_path, schemas.LOAN_TAPE_SCHEMA, keep_pool_payoffs)
    invalid_rows = [
        make_loan_month(None, "012022"),
        make_loan_month("X", "bad"),
        make_loan_month("X", "012022", orig_rate="?"),
    ]
    runner.send(make_tape(spark, [make_loan_month("A", "012022", True), *invalid_rows]))
    runner.send(
        make_tape(spark, [make_loan_month("B", "012022", True, orig_upb=None)]), stop
    )
    output_df = runner.send(make_tape(spark, [make_loan_month("C", "012022")] * 2))
    assert output_df.collect() == [("2022-01", 6.0, 4, 2, 200_000, 100 * (1 - 0.5**12))]


def test_table_rejects_stream_with_different_checkpoint(spark, tmp_path):
    tape_df = make_tape(spark, [make_loan_month("A", "012022", True)])
    runner_a, runner_b = (
        MicroBatchRunner(tmp_path / subdir, schemas.LOAN_TAPE_SCHEMA, keep_pool_payoffs)
        for subdir in "ab"
    )
    runner_a.send(tape_df)
    shutil.copytree(get_table_path(runner_a.output), get_table_path(runner_b.output))
    with pytest.raises(StreamingQueryException, match="belongs to another checkpoint"):
        runner_b.send(tape_df)


def test_running_stream_expires_old_table_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "KEPT_VERSIONS", 0)
    tape_df = make_tape(spark, [make_loan_month("A", "012022", True)] * 4).coalesce(1)
    tape_df.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "inbox"))
    stream = read_parquet_stream(
        spark, str(tmp_path / "inbox"), schemas.LOAN_TAPE_SCHEMA, files_per_batch=1
    )
    job = keep_pool_payoffs(stream, str(tmp_path))
    job.catch_up()

    assert job.read().first().n_payoffs == 4
    assert [layer.name for layer in (tmp_path / "table" / "changes").iterdir()] == [
        "00000003"
    ]


def test_micro_batches_do_not_reread_static_tape(spark, tmp_path):
    staged_path = str(tmp_path / "staged")
    make_tape(spark, [make_loan_month("A", "012025")]).write.parquet(staged_path)
    messages = (1, make_sent_at(1), make_loan_month("A", "012025")), (
        2,
        make_sent_at(1),
        make_loan_month("A", "032025"),
    )
    make_update_feed(spark, *messages).write.parquet(str(tmp_path / "inbox"))
    stream = read_parquet_stream(
        spark, str(tmp_path / "inbox"), schemas.TAPE_UPDATES_SCHEMA
    )
    static_inputs = (
        spark.read.parquet(staged_path),
        rates(spark, {"2024-12": 5.0}),
        LogisticModel(()),
    )
    activity_job = keep_activity(stream, str(tmp_path / "activity"), static_inputs[0])
    scoring_job = score_updates(stream, str(tmp_path / "scores"), *static_inputs)

    make_tape(spark, []).write.parquet(staged_path, mode="overwrite")
    activity_job.catch_up()
    scoring_job.catch_up()
    assert activity_job.read().select("n_corrections", "n_new").collect() == [(1, 1)]
    assert sorted(scoring_job.read().select("update_id", "age_m").collect()) == [
        (1, 0),
        (2, 2),
    ]


def test_streamed_prices_equal_batch_prices(spark, awkward_folder, tmp_path):
    quotes_df = TableReader(spark, awkward_folder).price_quotes()
    runner = MicroBatchRunner(
        tmp_path, schemas.PRICE_QUOTES_SCHEMA, keep_monthly_prices
    )
    runner.send(quotes_df.filter("quote_id < 70"))
    output_df = runner.send(quotes_df.filter("quote_id >= 70"))

    expected = run_sql(awkward_folder, load_query("monthly_prices"))
    assert_same_rows(output_df.select(expected.column_names), expected)
    assert output_df.filter(
        "price not between low_price - 1e-9 and high_price + 1e-9"
    ).isEmpty()


def test_status_uses_latest_month_then_latest_message(spark, tmp_path):
    runner = MicroBatchRunner(tmp_path, schemas.TAPE_UPDATES_SCHEMA, keep_loan_status)
    march_update = (
        5,
        make_sent_at(2),
        make_loan_month("A", "032026", servicer="North"),
    )
    runner.send(
        make_update_feed(
            spark,
            march_update,
            march_update,
            (6, make_sent_at(2), make_loan_month("A", "bad")),
        )
    )
    correction = (9, make_sent_at(9), make_loan_month("A", "022026", True))
    (status,) = runner.send(
        make_update_feed(spark, march_update, correction), stop_after_commit
    ).collect()
    assert (status.update_id, status.is_prepaid, status.n_messages) == (5, False, 2)

    same_month_updates = (7, make_sent_at(2), make_loan_month("A", "32026", True)), (
        8,
        make_sent_at(1),
        make_loan_month("A", "032026"),
    )
    (status,) = (
        runner.send(make_update_feed(spark, correction, *same_month_updates))
        .drop("sent_at")
        .collect()
    )
    assert status == ("A", 7, month(2026, 3), 150_000, None, True, 4)


def test_activity_counts_deduplicated_messages_by_utc_day(finely_sliced, tmp_path):
    staged_df = make_tape(
        finely_sliced, [make_loan_month("A", "12026", product="ARM")] * 2
    )
    runner = MicroBatchRunner(
        tmp_path, schemas.TAPE_UPDATES_SCHEMA, partial(keep_activity, staged=staged_df)
    )
    correction = (1, make_sent_at(1, hour=23), make_loan_month("A", "012026", True))
    null_key_update = (
        2,
        make_sent_at(1),
        make_loan_month(None, "012026", True, state=None),
    )
    runner.send(make_update_feed(finely_sliced, correction, null_key_update))
    later_updates = (3, make_sent_at(1), make_loan_month("A", "022026")), (
        4,
        make_sent_at(1),
        make_loan_month("B", "?", state=None),
    )
    output_df = runner.send(
        make_update_feed(finely_sliced, correction, *later_updates), stop_after_commit
    )
    assert output_df.orderBy("state").collect() == [
        (dt.date(2026, 4, 1), None, 2, 2, 0, 0, 0),
        (dt.date(2026, 4, 1), "CA", 2, 0, 1, 1, 1),
    ]


def test_messages_are_scored_exactly_once_using_loan_age(spark, tmp_path):
    terms = [
        ("intercept", -1.0),
        ("refi_incentive", 1.0),
        ("seasoning_ramp", 2.0),
        ("fico", 9.0),
    ]
    make_job = partial(
        score_updates,
        staged=make_tape(spark, [make_loan_month("A", "012025")]),
        market_rates=rates(spark, {"2024-12": 5.25}),
        model=LogisticModel(
            tuple(Term(name, 0.0, 1.0, weight) for name, weight in terms)
        ),
    )
    runner = MicroBatchRunner(tmp_path, schemas.TAPE_UPDATES_SCHEMA, make_job)
    known_loan_update = (1, make_sent_at(1), make_loan_month("A", "042026"))
    no_market_rate_update = (2, make_sent_at(1), make_loan_month("A", "112024"))
    arm_update = (3, make_sent_at(1), make_loan_month("A", "012026", product="ARM"))
    runner.send(
        make_update_feed(spark, known_loan_update, no_market_rate_update, arm_update)
    )
    zero_age_updates = (4, make_sent_at(1), make_loan_month("A", "122024")), (
        5,
        make_sent_at(1),
        make_loan_month("new", "012026"),
    )
    output_df = runner.send(
        make_update_feed(spark, known_loan_update, *zero_age_updates),
        stop_before_commit,
    )
    assert sorted(output_df.select("update_id", "age_m", "smm_pred").collect()) == [
        (1, 15, pytest.approx(1 / (1 + math.exp(-1)))),
        (4, 0, 0.5),
        (5, 0, 0.5),
    ]
