"""Test that steps with high per-row memory use scan materialized tables in small partitions."""

from unittest.mock import patch

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from paydown import execution
from paydown.models.forest import train_and_score_challenger
from paydown.schemas import NUMERIC_FEATURES
from tests.building import collect_column

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_forest_fits_all_train_rows_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(execution, "SMALL_SCAN_BYTES", 2**18)
    monkeypatch.setattr(execution, "SMALL_ROW_GROUP_ROWS", 500)
    df = spark.range(0, 10_000, 1, 1).selectExpr(
        "make_date(2022, int(id % 10) + 1, 1) as act_period_dt",
        "int(id % 7 = 0) as y_next",
        *(f"rand({seed}) as {name}" for seed, name in enumerate(NUMERIC_FEATURES)),
    )
    partition_sizes = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(forest, train_df):
        partition_sizes.extend(
            collect_column(train_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return original_fit(forest, train_df)

    with patch.object(RandomForestRegressor, "fit", fit_spy):
        scored_df = train_and_score_challenger(
            execution.materialize(df, small_row_groups=True)
        )
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) <= 2_000
    assert scored_df.count() == 2_000


@pytest.mark.parametrize(
    ("chosen", "inside"),
    [
        (None, "8388608"),
        ("1GB", "8388608"),
        ("9m", "8388608"),
        ("1m", "1m"),
        ("4096", "4096"),
    ],
)
def test_small_scans_caps_and_restores_max_partition_bytes(spark, chosen, inside):
    session = spark.newSession()
    if chosen:
        session.conf.set(MAX_PARTITION_BYTES_KEY, chosen)
    with pytest.raises(LookupError, match=f"^{inside}$"), execution.small_scans(
        session
    ):
        raise LookupError(session.conf.get(MAX_PARTITION_BYTES_KEY))
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) == chosen
