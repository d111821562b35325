"""Build constant columns from small Python collections."""

import json
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array column. Pass struct and map elements as dictionaries.

    The array is serialized as one JSON literal that Spark constant-folds during planning. Building
    it element by element would cost one JVM call and one plan node per element.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_index(keys: Sequence[str], lookup_key: Column) -> Column:
    """Return the zero-based index of `lookup_key` in the distinct `keys`, or null if absent.

    Spark scans arrays and maps linearly, so the keys are bucketed into small maps by CRC32 hash,
    which keeps lookup time independent of the number of keys.
    """
    buckets = [{} for _ in range(len(keys) + 1)]
    for index, key in enumerate(keys):
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = index
    bucket = (F.crc32(lookup_key) % len(buckets)).cast("int")
    return F.try_element_at(
        constant_array(buckets, "map<string, int>")[bucket], lookup_key
    )
