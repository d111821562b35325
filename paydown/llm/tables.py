"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.execution import materialize, scratch_scope

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Arguments = ParamSpec("Arguments")


def stored_result(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a multi-step job to materialize its result and clean up its intermediate files.

    Each step's shuffle files are deleted once its table is written, and the intermediate tables
    are deleted once the result is written. The job's first argument must be a DataFrame.
    """

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        conf = df.sparkSession.conf
        caller_context = copy_context()
        previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            with scratch_scope():
                return caller_context.run(materialize, job(*args, **kwargs))
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)

    return wrapper


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_texts_with_ids(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full sanitized text, dropping rows with a null id."""
    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).dropna(
        subset="doc_id"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` only once for `body`, even if `body` uses it in a loop over an array."""
    return F.transform(F.array(value), body)[0]


def drawn(fraction: Column | float, *keys: Column | str) -> Column:
    """Return a deterministic sampling predicate that selects about `fraction` of the rows."""
    return (
        F.pmod(F.xxhash64(F.lit("draw"), *keys), F.lit(2**48)) < F.lit(fraction) * 2**48
    )
