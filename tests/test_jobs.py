"""End-to-end tests that verify the output files of the jobs and the CLI."""

import json
import logging
import shutil

import numpy as np
import pandas as pd
import pytest

from paydown import cli
from paydown.plans import diagnostics, modelling
from paydown.queries import jobs, loans
from paydown.queries.inputs import Inputs
from paydown.queries.sql import load_query
from paydown.sources.keyed_table import KeyedTable
from paydown.sources.results import COEFFICIENTS, POOLS, TRADES, ResultStore
from paydown.sources.tables import TableReader
from tests.brute_force import (
    BalancedLogit,
    build_feature_matrix,
    is_train,
    sigmoid,
    with_intercept,
)
from tests.building import make_loan_month, make_tape, write_text_files
from tests.comparing import assert_same_rows, run_sql

CHARTS = [
    *diagnostics.LOAN_PROFILES,
    *diagnostics.POOL_CHARTS,
    *diagnostics.TRADE_CHARTS,
]
CHARTS.append("top_coefficients")


@pytest.fixture(scope="module")
def finished_run(spark, medium_folder, tmp_path_factory):
    """Run the full pipeline on already ingested raw files and return the output directory."""
    run_dir = tmp_path_factory.mktemp("run")
    raw_dir = write_text_files(
        f"{medium_folder}/tape_lines.parquet", "line_id", run_dir / "loans"
    )
    prices_dir = write_text_files(
        f"{medium_folder}/price_lines.parquet", "line_no", run_dir / "exports"
    )
    assert cli.main(["ingest", raw_dir, str(run_dir / "staged")]) == 0
    staged_files = sorted((run_dir / "staged").rglob("*"))
    options = [
        "--prices",
        prices_dir,
        "--rates",
        f"{medium_folder}/market_rates.parquet",
    ]
    assert (
        cli.main(["all", raw_dir, str(run_dir), "--sample-fraction", "1", *options])
        == 0
    )
    assert sorted((run_dir / "staged").rglob("*")) == staged_files
    return run_dir


@pytest.fixture
def results(spark, finished_run, tmp_path):
    """Return a per-test copy of the `finished_run` results that is safe to modify."""
    return ResultStore(
        spark, str(shutil.copytree(finished_run / "results", tmp_path / "results"))
    )


@pytest.fixture(autouse=True)
def quiet_afterwards():
    yield
    logging.getLogger("paydown").setLevel(logging.NOTSET)


def read_csv(csv_dir):
    return pd.concat(
        pd.read_csv(part_file) for part_file in sorted(csv_dir.glob("*.csv"))
    )


def test_full_run_outputs_match_summary(finished_run):
    summary = json.loads((finished_run / "results" / "summary.json").read_text())
    panel = pd.read_parquet(finished_run / "results" / "panel")
    coefficients, pools, priced_pools, trades = (
        read_csv(finished_run / "results" / name)
        for name in ("coefficients", "pools", "priced_pools", "trades")
    )
    assert summary["n_train"] + summary["n_test"] == len(panel) == pools.n_loans.sum()
    assert (summary["n_pools"], summary["n_priced"]) == (len(pools), len(priced_pools))
    assert summary["pool_correlation"] == pytest.approx(
        pools.cpr_model.corr(pools.cpr_actual)
    )
    assert summary["backtest"]["total_pnl"] == pytest.approx(trades.pnl.sum())
    assert coefficients.coefficient.abs().is_monotonic_decreasing
    assert list(summary["top_coefficients"]) == coefficients.feature[:15].tolist()

    output_names = {path.name for path in (finished_run / "diagnostics").iterdir()}
    assert output_names == {*CHARTS, "cpr_heatmaps_wide"}
    actual_heatmap = read_csv(
        finished_run / "diagnostics" / "cpr_heatmaps_wide" / "measure=cpr_model"
    )
    expected_heatmap = pools.pivot(
        index="year_month", columns="coupon_bucket", values="cpr_model"
    )
    np.testing.assert_allclose(actual_heatmap.set_index("year_month"), expected_heatmap)


def test_backtest_trades_match_reference_model_speeds(spark, medium_folder, panel):
    trades_df = jobs.model_and_backtest_run(spark, medium_folder)
    non_model_columns = [
        "year_month",
        "coupon_bucket",
        "smm_actual",
        "n_loans",
        "price",
        "price_z",
    ]
    expected_trades = run_sql(medium_folder, load_query("backtest_trades"))
    assert_same_rows(
        trades_df.select(non_model_columns), expected_trades.select(non_model_columns)
    )

    panel_pdf = panel.toPandas()
    train_mask = is_train(panel_pdf)
    features = build_feature_matrix(panel_pdf, train_mask)
    coefficients = BalancedLogit(
        features[train_mask], panel_pdf.y_next[train_mask]
    ).minimiser()
    panel_pdf["exact"] = sigmoid(with_intercept(features) @ coefficients)
    expected = panel_pdf.groupby(
        ["year_month", (panel_pdf.orig_rate * 2).round() / 2]
    ).exact.mean()
    actual = trades_df.toPandas().set_index(["year_month", "coupon_bucket"]).smm_model
    np.testing.assert_allclose(actual, expected[actual.index], atol=1e-3)


def test_default_run_matches_unsampled_run_on_presampled_input(
    spark, medium_folder, tmp_path
):
    sample_df = loans.sample_quarter_rows(spark, medium_folder)
    sample_df.write.parquet(str(tmp_path / "loan_tape.parquet"))
    for table in ("market_rates", "price_quotes"):
        shutil.copy(f"{medium_folder}/{table}.parquet", tmp_path)

    trades_df = jobs.sampled_model_run(spark, medium_folder)
    assert 0.33 < trades_df.toPandas().n_loans.sum() / sample_df.count() < 1
    assert_same_rows(
        trades_df, jobs.model_and_backtest_run(spark, str(tmp_path)), tolerance=1e-6
    )


def test_reports_are_saved_when_logging_is_suppressed(spark, small_folder, tmp_path):
    logging.getLogger("paydown").setLevel(logging.CRITICAL)
    inputs = Inputs(spark, small_folder)
    results = ResultStore(spark, str(tmp_path))
    panel = inputs.saved_panel(results)
    modelling.save_pools(results, inputs.model().score(panel))

    labels = run_sql(small_folder, load_query("model_panel"))["y_next"].to_numpy()
    quarters = (
        run_sql(small_folder, "SELECT file_quarter FROM loan_tape")
        .to_pandas()
        .file_quarter
    )
    assert results.load_report("panel_report") == {
        "rows_loaded": quarters.value_counts().to_dict(),
        "absent_quarters": [],
        "n_rows": len(labels),
        "n_prepay": labels.sum(),
        "prepay_rate": pytest.approx(labels.mean()),
    }
    pools = run_sql(
        small_folder, load_query("pool_speeds") + " ORDER BY 1, 2"
    ).to_pylist()
    report = results.load_report("pools_report")
    assert report["n_pools"] == len(pools)
    assert report["first_pools"] == [pytest.approx(pool) for pool in pools[:10]]


def test_diagnostics_reject_partial_results_from_failed_rerun(spark, results, tmp_path):
    no_prepay_dir = str(tmp_path / "staged")
    charts_dir = str(tmp_path / "charts")
    make_tape(spark, [make_loan_month("A", "012022")]).write.parquet(no_prepay_dir)
    with pytest.raises(ValueError, match="both labels"):
        modelling.run_model(
            spark, no_prepay_dir, results.folder, settings=modelling.UNSAMPLED_SETTINGS
        )
    with pytest.raises(ValueError, match="left unfinished"):
        diagnostics.run_diagnostics(spark, results.folder, charts_dir)
    with pytest.raises(ValueError, match="left unfinished"):
        results.load_report("summary")


def test_rerun_without_prices_clears_stale_trades(
    spark, medium_folder, results, caplog
):
    settings = modelling.Settings(
        ["2022Q1", "2031Q1"], 0.5, sample_by="loans", rate_fill="as-of"
    )
    staged_path = f"{medium_folder}/loan_tape.parquet"
    summary = modelling.run_model(spark, staged_path, results.folder, settings=settings)

    assert "not staged: 2031Q1" in caplog.text and "no prices" in caplog.text
    assert summary == results.load_report("summary") and summary["backtest"] is None
    assert results.load_panel().count() == summary["n_panel"]
    assert results.load(POOLS).count() == summary["n_pools"]
    assert results.load(TRADES).isEmpty()


def test_diagnostics_skip_charts_with_missing_inputs(spark, finished_run, tmp_path):
    full_results = ResultStore(spark, str(finished_run / "results"))
    results = ResultStore(spark, str(tmp_path))
    results.save_panel(
        full_results.load_panel().selectExpr(
            "age_m", "if(age_m > 0, y_next, null) y_next"
        )
    )
    results.save(POOLS, full_results.load(POOLS))
    results.save_coefficients(full_results.load(COEFFICIENTS).limit(0))
    charts_dir = shutil.copytree(finished_run / "diagnostics", tmp_path / "charts")
    tables = diagnostics.run_diagnostics(spark, results.folder, str(charts_dir))

    assert all(
        pd.read_parquet(charts_dir / skipped).empty
        for skipped in set(CHARTS) - set(tables)
    )
    assert set(tables) == {
        "prepay_rate_by_age",
        "top_coefficients",
        *diagnostics.POOL_CHARTS,
    }
    assert tables["prepay_rate_by_age"].where("age_m = 0").isEmpty()
    empty_table_stats = diagnostics.index(spark, tables).where(
        "table_name = 'top_coefficients'"
    )
    assert [row[2:] for row in empty_table_stats.collect()] == [(0, 0, None, None)] * 4


@pytest.mark.parametrize(
    ("table", "column"), [("pools", "cpr_actual"), ("coefficients", "feature")]
)
def test_diagnostics_raise_on_missing_required_column(
    spark, results, tmp_path, table, column
):
    table_dir = tmp_path / "results" / table
    incomplete_df = spark.createDataFrame(read_csv(table_dir).drop(columns=column))
    incomplete_df.write.csv(str(table_dir), mode="overwrite", header=True)
    with pytest.raises(ValueError, match=f"'{table}' lacks required column.*{column}"):
        diagnostics.run_diagnostics(spark, results.folder, str(tmp_path / "charts"))
    assert not (tmp_path / "charts").exists()


def test_diagnostics_raise_on_missing_label_column(spark, results, tmp_path):
    results.save_panel(spark.range(1))
    with pytest.raises(ValueError, match="y_next"):
        diagnostics.run_diagnostics(spark, results.folder, str(tmp_path / "charts"))


def test_coefficients_round_trip_is_lossless(spark, tmp_path):
    names = [
        "state_TX ",
        " state",
        'state_a,"b',
        "state_\n",
        "state_\\",
        "state_é",
        "#state",
    ]
    values = [0.1 + 0.2, -1e-300, 5e-324, 1.7976931348623157e308, None, 0.0, 1 / 3]
    coefficients_df = spark.createDataFrame(
        zip(names, values, strict=True), COEFFICIENTS.schema
    )
    results = ResultStore(spark, str(tmp_path))
    assert_same_rows(
        results.save_coefficients(coefficients_df), coefficients_df, tolerance=0
    )
    assert_same_rows(results.load(COEFFICIENTS), coefficients_df, tolerance=0)


def test_cli_report_merge_and_stream_commands(spark, small_folder, tmp_path, capsys):
    reader = TableReader(spark, small_folder)
    output_dir = str(tmp_path / "prices")
    assert (
        cli.main(
            [
                "--quiet",
                "report",
                "monthly_prices",
                small_folder,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_dir),
        run_sql(small_folder, load_query("monthly_prices")),
    )
    assert cli.main(["report", "top_coefficients", small_folder]) == 0
    assert "abs_coefficient" in capsys.readouterr().out

    staged_args = ["--staged", reader.path("loan_tape")]
    assert (
        cli.main(
            ["merge", reader.path("tape_updates"), str(tmp_path / "book"), *staged_args]
        )
        == 0
    )
    merged_df = KeyedTable.open(spark, str(tmp_path / "book" / "tape" / "rows")).read()
    expected = run_sql(small_folder, load_query("upsert_tape_updates"))
    assert_same_rows(merged_df.select(expected.column_names), expected)
    assert KeyedTable.open(spark, str(tmp_path / "book" / "pools")).version() == 1

    reader.tape_updates().write.parquet(str(tmp_path / "inbox"))
    stream_args = [
        "stream",
        "scores",
        str(tmp_path / "inbox"),
        str(tmp_path / "scores"),
        *staged_args,
    ]
    assert cli.main(stream_args) == 1
    assert cli.main([*stream_args, "--terms", reader.path("model_terms")]) == 0
    assert (
        not KeyedTable.open(spark, str(tmp_path / "scores" / "table")).read().isEmpty()
    )


def test_cli_reports_invalid_input_without_traceback(spark, tmp_path, caplog):
    assert cli.main(["model", str(tmp_path), str(tmp_path / "results")]) == 1
    assert cli.main(["report", "no_such_report", str(tmp_path)]) == 1
    assert "No staged quarter" in caplog.text and "no report named" in caplog.text
