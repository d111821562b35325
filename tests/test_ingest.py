"""Tests for staging raw files as Parquet and loading them as one table. All data is synthetic."""

import datetime as dt
import gzip
import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paydown.operators.prices import Dialect
from paydown.plans.ingest import ingest_prices, ingest_quarters
from paydown.queries.sql import load_query
from paydown.sources.market_data import load_market_rates, load_prices
from paydown.sources.receipts import RECEIPT_FILE
from paydown.sources.staged import load_staged
from tests.building import (
    collect_column,
    make_loan_month,
    format_raw_line,
    write_text_files,
)
from tests.comparing import assert_same_rows, run_sql


def write_raw_file(path: Path, loan_ids) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            format_raw_line(make_loan_month(loan_id, "012022")) + "\n"
            for loan_id in loan_ids
        )
    )


def read_staged_loan_ids(spark, staged_dir) -> list[str]:
    return collect_column(load_staged(spark, str(staged_dir)).rows, "loan_id", "row_id")


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "60k")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def test_ingest_preserves_fields_and_line_order(small_splits, awkward_folder, tmp_path):
    raw_dir = write_text_files(
        f"{awkward_folder}/tape_lines.parquet", "line_id", tmp_path / "raw"
    )
    outcomes = ingest_quarters(small_splits, raw_dir, str(tmp_path / "staged"))

    actual = (
        load_staged(small_splits, str(tmp_path / "staged"))
        .rows.toArrow()
        .sort_by("row_id")
    )
    expected = run_sql(awkward_folder, load_query("staged_lines"))
    expected = expected.sort_by(
        [("file_quarter", "ascending"), ("line_id", "ascending")]
    )
    assert actual.drop("row_id").to_pylist() == expected.drop("line_id").to_pylist()
    assert (
        len(actual["row_id"].unique())
        == len(actual)
        == sum(outcome.n_rows for outcome in outcomes)
    )

    statuses = {
        outcome.quarter: (outcome.status, outcome.n_skipped > 0) for outcome in outcomes
    }
    assert statuses["2022Q3"] == ("empty", True) and statuses["2022Q4"] == (
        "absent",
        False,
    )
    assert not (tmp_path / "staged" / "file_quarter=2022Q3").exists()


def test_part_files_are_read_in_filename_order(small_splits, tmp_path):
    loan_ids = [f"{i:05}" for i in range(2000)]
    parts = {
        "a 1%+.txt": loan_ids[:10],
        "b.txt": loan_ids[10:1500],
        "c.txt": [],
        "d.txt": loan_ids[1500:],
    }
    for file_name, part_loan_ids in parts.items():
        write_raw_file(tmp_path / "raw" / "2022Q1.csv" / file_name, part_loan_ids)
    ingest_quarters(small_splits, str(tmp_path / "raw"), str(tmp_path / "staged"))
    assert read_staged_loan_ids(small_splits, tmp_path / "staged") == loan_ids


def test_restart_reprocesses_only_incomplete_or_changed_quarters(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    staged_dir = tmp_path / "staged"
    quarters = {"2022Q1": "A", "2022Q2": "B", "2022Q3": "C", "2022Q4": "D"}
    for quarter, loan_id in quarters.items():
        write_raw_file(raw_dir / f"{quarter}.csv", [loan_id])
    ingest_quarters(spark, str(raw_dir), str(staged_dir), quarters)

    (staged_dir / "file_quarter=2022Q2" / RECEIPT_FILE).unlink()
    (staged_dir / "file_quarter=2022Q2" / "_temporary").mkdir()
    (staged_dir / "file_quarter=2022Q3" / "part-torn.parquet").write_text("PAR1")
    write_raw_file(raw_dir / "2022Q4.csv", ["E", "F"])
    with pytest.raises(ValueError, match="unfinished"):
        load_staged(spark, str(staged_dir), ["2022Q2"])
    outcomes = ingest_quarters(spark, str(raw_dir), str(staged_dir), quarters)

    assert [outcome.reused for outcome in outcomes] == [True, False, False, False]
    assert read_staged_loan_ids(spark, staged_dir) == list("ABCEF")
    rerun_outcomes = ingest_quarters(spark, str(raw_dir), str(staged_dir), quarters)
    assert rerun_outcomes == [outcome._replace(reused=True) for outcome in outcomes]


def test_restart_recovers_from_failed_write(small_splits, tmp_path):
    spark = small_splits
    raw_dir = tmp_path / "raw"
    staged_dir = tmp_path / "staged"
    write_raw_file(raw_dir / "2022Q1.csv", ["A"])
    write_raw_file(raw_dir / "2022Q2.csv" / "a.txt", map(str, range(2000)))
    # Truncate the last part file so that the task reading it fails.
    gzip_bytes = gzip.compress(format_raw_line(make_loan_month("Z", "012022")).encode())
    (raw_dir / "2022Q2.csv" / "b.txt.gz").write_bytes(gzip_bytes[:-12])
    with pytest.raises(Py4JJavaError, match=r"(?s)calling o\d+\.parquet.*b.txt.gz"):
        ingest_quarters(spark, str(raw_dir), str(staged_dir))
    with pytest.raises(ValueError, match="2022Q2 was left unfinished"):
        load_staged(spark, str(staged_dir))

    (raw_dir / "2022Q2.csv" / "b.txt.gz").write_bytes(gzip_bytes)
    q1_outcome, q2_outcome, *_ = ingest_quarters(spark, str(raw_dir), str(staged_dir))
    assert (q1_outcome.reused, q2_outcome.reused, q2_outcome.n_rows) == (
        True,
        False,
        2001,
    )
    ingest_quarters(spark, str(raw_dir), baseline_dir := str(tmp_path / "undisturbed"))
    assert_same_rows(
        load_staged(spark, str(staged_dir)).rows, load_staged(spark, baseline_dir).rows
    )

    staged_files = sorted(staged_dir.rglob("*"))
    ingest_quarters(spark, str(raw_dir), str(staged_dir))
    assert sorted(staged_dir.rglob("*")) == staged_files


def test_reingesting_empty_quarter_removes_stale_rows(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    staged_dir = tmp_path / "staged"
    write_raw_file(raw_dir / "2022Q1.csv", ["A"])
    for loan_ids in (["B", "C"], []):
        write_raw_file(raw_dir / "2022Q2.csv", loan_ids)
        _, outcome = ingest_quarters(
            spark, str(raw_dir), str(staged_dir), ["2022Q1", "2022Q2"]
        )
        assert read_staged_loan_ids(spark, staged_dir) == ["A", *loan_ids]
    assert (outcome.status, outcome.n_rows) == ("empty", 0)


def test_ingest_preserves_active_spark_session(spark, tmp_path):
    write_raw_file(tmp_path / "raw" / "2022Q1.csv", ["A"])
    active_session = SparkSession.active()
    ingest_quarters(spark, str(tmp_path / "raw"), str(tmp_path / "staged"))

    assert SparkSession.active() is active_session
    train_df = spark.range(2).select(
        array_to_vector(F.array("id")).alias("features"), "id"
    )
    classifier = LogisticRegression(labelCol="id", maxIter=1).fit(train_df)
    assert len(classifier.transform(train_df).collect()) == 2


def test_quarters_with_different_schemas_are_unioned_by_name(spark, tmp_path):
    data_by_quarter = {
        "2022Q1": {"LOAN_ID": ["b", "a"], "DTI": ["1", "2"]},
        "2023Q1": {"servicer": ["s"], "loan_id": ["c"]},
        "2023Q2": {"loan_id": ["unlisted"]},
    }
    for quarter, columns in data_by_quarter.items():
        pq.write_table(pa.table(columns), tmp_path / f"{quarter}.parquet")

    loaded = load_staged(spark, str(tmp_path), ["2023Q1", "2022Q4", "2022Q1"])
    df = loaded.rows.orderBy("row_id").select(
        "file_quarter", "loan_id", "dti", "servicer"
    )
    assert df.collect() == [
        ("2022Q1", "b", "1", None),
        ("2022Q1", "a", "2", None),
        ("2023Q1", "c", None, "s"),
    ]
    assert loaded.absent == ["2022Q4"]
    assert loaded.rows_per_quarter == {"2022Q1": 2, "2023Q1": 1}


def test_load_staged_filters_single_table_by_quarter(spark, small_folder):
    loaded = load_staged(
        spark, f"{small_folder}/loan_tape.parquet", ["2022Q1", "2030Q1"]
    )
    assert loaded.rows_per_quarter == {"2022Q1": loaded.rows.count()}
    assert loaded.absent == ["2030Q1"]


def test_load_staged_raises_when_no_quarters_are_found(spark, small_folder, tmp_path):
    with pytest.raises(FileNotFoundError, match="No staged quarter"):
        load_staged(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="None of 2030Q1"):
        load_staged(spark, f"{small_folder}/loan_tape.parquet", ["2030Q1"])


def test_price_exports_are_parsed_with_per_file_headers(small_splits, tmp_path, caplog):
    exports = {
        "a 1%+.csv": "FNCL_5,Date,FNCL 5 ALL Mtge,FNCL_6_5\n99,1/3/22,1,2\n\nhalted,1/4/22\n",
        "long.csv": "Date,FNCL 2.5 ALL Mtge\n"
        + "Date,FNCL_7\n" * 20_000
        + "2022-02-01, 98 \n" * 2,
        "undated.csv": "Day,FNCL_5\nDate,FNCL_5\n2022-01-03,97\n",
    }
    (tmp_path / "raw").mkdir()
    for file_name, text in exports.items():
        (tmp_path / "raw" / file_name).write_text(text)
    with caplog.at_level(logging.WARNING):
        prices_df = ingest_prices(small_splits, str(tmp_path / "raw"), str(tmp_path))

    assert sorted(prices_df.collect()) == [
        ("a 1%+.csv", dt.date(2022, 1, 3), "2022-01", 5.0, 99.0),
        *[("long.csv", dt.date(2022, 2, 1), "2022-02", 2.5, 98.0)] * 2,
    ]
    assert "1 exports have no Date heading" in caplog.text
    assert pq.read_table(tmp_path / "undated_files").to_pydict() == {
        "file_name": ["undated.csv"]
    }
    for subdir in ("raw", "prices"):
        assert_same_rows(load_prices(small_splits, str(tmp_path / subdir)), prices_df)
    assert load_prices(small_splits, str(tmp_path / "raw" / "long.csv")).count() == 2
    assert load_prices(small_splits, str(tmp_path / "nothing")) is None


def test_all_exports_missing_date_column_are_reported_on_every_run(
    spark, tmp_path, caplog
):
    file_names = [f"prices_{i:04}.csv" for i in range(130)]
    (tmp_path / "raw").mkdir()
    for file_name in file_names:
        (tmp_path / "raw" / file_name).write_text("Day,FNCL_5\n2022-01-03,97\n")
    for _ in range(2):
        caplog.clear()
        assert ingest_prices(spark, str(tmp_path / "raw"), str(tmp_path)).isEmpty()
        assert "130 exports have no Date heading" in caplog.text
        assert (
            collect_column(
                spark.read.parquet(str(tmp_path / "undated_files")), "file_name"
            )
            == file_names
        )


def test_csv_dialect_enables_quoted_fields_and_extra_date_formats(
    spark, tmp_path, caplog
):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        '"Note, ""long""","Date",,"FNCL 5 ALL Mtge"\n"a,b",2023/01/05,,"99.5"\n,"1/6/23",x,98\n'
    )
    assert load_prices(spark, str(export_path)).isEmpty()
    assert "1 exports have no Date heading" in caplog.text
    assert ingest_prices(spark, str(export_path), str(tmp_path)).isEmpty()

    prices_df = ingest_prices(
        spark, str(export_path), str(tmp_path), Dialect(True, ("yyyy/MM/dd",))
    )
    assert sorted(
        prices_df.select("quote_date", "coupon_bucket", "price").collect()
    ) == [
        (dt.date(2023, 1, 5), 5.0, 99.5),
        (dt.date(2023, 1, 6), 5.0, 98.0),
    ]


def test_market_rates_load_from_defaults_or_csv(spark, tmp_path):
    default_rates = dict(load_market_rates(spark).collect())
    assert (len(default_rates), default_rates["2022-01"], default_rates["2023-12"]) == (
        24,
        3.45,
        6.95,
    )
    (tmp_path / "rates.csv").write_text("year_month,market_rate\n2024-01,6.5\n")
    assert load_market_rates(spark, str(tmp_path / "rates.csv")).collect() == [
        ("2024-01", 6.5)
    ]
