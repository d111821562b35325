"""Test the query plan properties required to scale to a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from paydown import execution
from paydown.models.scoring import score_with_each_model, load_models
from paydown.operators.pools import pool_speeds
from paydown.queries import loans, scores, speeds
from paydown.queries.inputs import Inputs


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scored_panel_shuffles_loan_rows_once(spark, medium_folder, plan_of):
    plan = plan_of(Inputs(spark, medium_folder).scored())
    all_columns_plan, keys_only_plan = plan.split("BroadcastExchange", 1)
    assert all_columns_plan.count("Exchange ") == all_columns_plan.count("Sort ") == 1
    assert "SinglePartition" not in all_columns_plan
    assert "orig_upb" not in keys_only_plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)

    # All other shuffles run after the partial aggregation to one row per slice and month.
    _, pre_agg_plan = re.split(
        r"\[slice_no#\d+, act_period_dt#\d+\], functions=\[partial_", plan
    )
    assert "loan_tape" in pre_agg_plan and not re.search(
        r"\bExchange|Window", pre_agg_plan
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, small_folder, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    inputs = Inputs(session, small_folder)
    models = load_models(inputs.model_terms())
    for panel_df in (inputs.panel(), inputs.stored_features("orig_rate")):
        plan = plan_of(
            pool_speeds(score_with_each_model(panel_df, models), ["model_name"]),
            "codegen",
        )
        method_sizes = [
            int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan)
        ]
        assert 1000 < max(method_sizes) < 8000


def test_actual_speeds_use_column_pruning_and_predicate_pushdown(
    spark, medium_folder, plan_of
):
    plan = plan_of(speeds.actual_pool_speeds(spark, medium_folder), "formatted")
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = [
        "row_id",
        "loan_id",
        "act_period",
        "orig_rate",
        "product",
        "zero_bal_code",
        "zb_dte",
    ]
    assert re.findall(r"(\w+):", schema) == expected_columns
    assert re.search(r"PushedFilters: .*In\(product", plan)


@pytest.mark.parametrize(
    "report",
    [loans.clean_loan_months, loans.market_rate_asof, loans.sample_quarter_rows],
)
def test_row_level_reports_do_not_shuffle(spark, medium_folder, plan_of, report):
    assert not re.search(r"\bExchange", plan_of(report(spark, medium_folder)))


def test_top_risk_loans_applies_group_limit_before_shuffle(
    spark, medium_folder, plan_of
):
    plan = plan_of(scores.top_risk_loans(spark, medium_folder))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_broadcast_and_collect_respect_row_limit(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    small_df, large_df = (
        execution.broadcast_if_small(session.range(n), max_rows=10) for n in (10, 11)
    )
    assert "Broadcast" in plan_of(session.range(100).join(small_df, "id"))
    assert "Broadcast" not in plan_of(session.range(100).join(large_df, "id"))
    with pytest.raises(ValueError, match="more than 10 levels"):
        execution.collect_at_most(large_df, 10, "levels")


def test_table_over_text_byte_limit_is_not_broadcast(spark, plan_of, monkeypatch):
    monkeypatch.setattr(execution, "MAX_BROADCAST_TEXT_BYTES", 1_000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    long_text_df = execution.broadcast_if_small(
        session.range(2).selectExpr("id", "repeat('x', 501) text")
    )
    assert "Broadcast" not in plan_of(session.range(100).join(long_text_df, "id"))


def test_slices_exceeding_configured_size_are_logged(spark, caplog):
    assert (
        execution.compute_slice_count(spark, 2_000_000 * execution.MAX_SLICES)
        == execution.MAX_SLICES
    )
    assert "Slices will hold 2000000 rows" in caplog.text


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = execution.materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_scratch_folder():
        return Path(execution.scratch_folder(spark, "test").removeprefix("file:"))

    existing_folder = create_scratch_folder()
    with execution.scratch_scope():
        scoped_folders = [
            create_scratch_folder(),
            *execution.run_concurrently(spark, [create_scratch_folder]),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert existing_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        execution.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "test"
        )
