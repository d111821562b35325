"""Quarantine staged rows that are dropped before modelling so they can be reviewed."""

from pyspark.sql import DataFrame

from paydown.execution import scratch_scope
from paydown.operators.quality import find_dropped_rows
from paydown.reporting import save_report
from paydown.sources.filesystem import Location


@scratch_scope()
def quarantine_dropped_rows(
    staged: DataFrame, market_rates: DataFrame, folder: str
) -> DataFrame:
    """Write dropped rows to ``dropped_rows`` in `folder`, with all raw fields and the drop reason.

    Row counts by reason are written to ``reasons.json``.
    """
    dropped_df = find_dropped_rows(staged, market_rates)
    path = f"{folder}/dropped_rows"
    dropped_df.write.parquet(path, mode="overwrite")
    quarantined_df = staged.sparkSession.read.schema(dropped_df.schema).parquet(path)
    reason_counts = dict(sorted(quarantined_df.groupBy("reason").count().collect()))
    save_report(Location(staged.sparkSession, folder), "reasons", reason_counts)
    return quarantined_df
