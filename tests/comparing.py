"""Compare tables regardless of row order, within a floating-point tolerance."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

TABLES = (
    "documents",
    "embeddings",
    "loan_tape",
    "market_rates",
    "model_terms",
    "price_lines",
    "price_quotes",
    "tape_lines",
    "tape_updates",
)


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, compute: Callable[..., object]
) -> Iterator[dict[tuple, Future]]:
    """Run `compute` concurrently on the parameters of each selected test that uses the fixture.

    Query planning dominates small Spark jobs, so running several takes little longer than one.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = dict.fromkeys(tuple(test.callspec.params.values()) for test in tests)
    pool = ThreadPoolExecutor(5)
    try:
        yield {case: pool.submit(compute, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a query in DuckDB over the tables of a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                path = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows."""
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name], tolerance)


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=tolerance,
            atol=tolerance,
            err_msg=name,
        )
    else:
        mismatches = (
            pc.indices_nonzero(pc.not_equal(actual, expected))[:5]
            if len(actual)
            else []
        )
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches)} != {expected.take(mismatches)}"


def _sort_for_comparison(table: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error cannot reorder distinct keys."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
