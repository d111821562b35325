"""Tests for standardised feature arrays: their values and generated code size."""

import re

import numpy as np
from pyspark.sql import functions as F

from paydown.execution import materialize, create_local_dataframe
from paydown.models.encoding import Design, training_matrix
from paydown.schemas import NUMERIC_FEATURES
from tests.building import month
from tests.measuring import measured


def make_synthetic_design(spark, n_states):
    df = spark.range(600).selectExpr(
        "id as row_id",
        "make_date(2022, int(id div 60) + 1, 1) as act_period_dt",
        "int(id % 7 = 0) as y_next",
        *(f"rand({seed}) as {name}" for seed, name in enumerate(NUMERIC_FEATURES)),
        f"if(id % 11 = 0, null, string(id % {n_states})) as state",
        "string(id % 4) as purpose",
        "string(id % 3) as channel",
    )
    return Design.of(materialize(df))


def test_training_matrix_codegen_stays_below_jit_method_size_limit(spark, capsys):
    design = make_synthetic_design(spark, n_states=57)
    training_matrix(design, design.train).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 1000 < max(map(int, method_sizes)) < 8000


def test_dummy_encoding_handles_high_cardinality_single_level_and_nulls(spark):
    design = Design.of(
        make_synthetic_design(spark, n_states=150).panel.withColumn(
            "purpose", F.lit("P")
        )
    )
    panel_pdf = design.panel.orderBy("row_id").toPandas()
    scaling = design.scaling(design.train)
    dummies = (panel_pdf[name] == level for name, level in design.encoding.dummies)
    unscaled = np.column_stack([panel_pdf[list(NUMERIC_FEATURES)], *dummies])

    actual = [
        row.features for row in sorted(training_matrix(design, design.train).collect())
    ]
    assert unscaled.shape == (600, 20 + 149 + 2)
    assert np.array_equal(actual, (unscaled - scaling.mean) / scaling.std)


def test_moments_and_levels_are_computed_in_single_scan(spark, panel):
    with measured(spark) as metrics:
        design = Design.of(panel)
        design.scaling(design.train)
    assert design.period.n_rows <= metrics.rows_read < 1.5 * design.period.n_rows


def test_null_empty_and_duplicate_levels_do_not_affect_numeric_moments(spark):
    label_state_pairs = [
        (0, ""),
        (1, "CA"),
        (1, "CA"),
        (0, "CA"),
        (1, None),
        (None, "CA"),
        (None, "TX"),
    ]
    df = create_local_dataframe(
        spark,
        [
            (month(2022, 1), label, float(i), state)
            for i, (label, state) in enumerate(label_state_pairs)
        ],
        "act_period_dt date, y_next int, ltv double, state string",
    )
    design = Design.of(df, ["ltv"], drop_first=False)
    scaling = design.scaling(design.train)
    assert design.encoding.names == ["ltv", "state_", "state_CA"]
    assert scaling.dummy_counts.tolist() == [[1, 1], [0, 2]]
    assert np.allclose([*scaling.mean, scaling.std[0]], [3, 1 / 7, 3 / 7, 2])

    empty_design = Design.of(df.limit(0), ["ltv"])
    assert empty_design.encoding.names == ["ltv"] and not empty_design.period.months
