"""Tests for key lookups on a write-once table."""

import re

from paydown.execution import create_local_dataframe
from paydown.sources.lookup import LookupTable


def test_lookup_reads_plain_parquet_with_partition_pruning(finely_sliced):
    source_df = finely_sliced.range(3_000).selectExpr(
        "nullif(string(id % 1000), '0') as k", "id as v"
    )
    lookup = LookupTable(source_df, "k", 3_000)
    keys_df = create_local_dataframe(
        finely_sliced, [["7"], ["7"], ["unknown"], [None]], "k string"
    )
    matched_df = lookup.read_for(keys_df)
    assert sorted(matched_df.collect()) == [("7", 7), ("7", 1_007), ("7", 2_007)]

    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*lookup_bucket", plan)
    bucket_files = [
        path for path in matched_df.inputFiles() if "lookup_bucket=" in path
    ]
    assert finely_sliced.read.parquet(*bucket_files).columns == ["k", "v"]

    assert lookup.read_for(keys_df.limit(0)).isEmpty()
    assert LookupTable(source_df.limit(0), "k", 0).read_for(keys_df).isEmpty()
