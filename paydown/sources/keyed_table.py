"""A versioned, merge-on-read table that supports upserts and deletes on plain Parquet.

Each commit writes only its changed rows to a numbered folder and becomes visible once its commit
marker exists. Committed data is immutable, so a job interrupted at any point leaves the last
version intact and can safely be rerun. Reads merge the latest snapshot with subsequent commits.
A table supports only one writer at a time.

Each *layer* (a snapshot or a commit) is hash-bucketed by the first key column, so lookups on that
column scan only the matching buckets.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paydown.execution import (
    broadcast_stored,
    materialize,
    compute_slice_count,
    create_local_dataframe,
)
from paydown.sources.filesystem import Location, ManagedFolder

IS_DELETED = "is_deleted"
BUCKET = "bucket"
BUCKET_PART = "bucket_part"

# A snapshot is written once the commits since the last one exceed it in size, so the total cost of
# snapshots never exceeds that of the changes. These limits bound the commits between snapshots.
MIN_COMMITS_PER_SNAPSHOT = 3
MAX_COMMITS_PER_SNAPSHOT = 200

_CHANGES = "changes"
_SNAPSHOTS = "snapshots"
_MARKER = "_COMMITTED"
_LAYOUT_FILE = "_layout.json"


class KeyedTable:
    """A versioned table with one row per key. Null is treated as a regular key value.

    With `inserts_only`, the writer guarantees that keys are never repeated, so commits are read
    without merging and are never compacted into a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        inserts_only: bool = False,
    ):
        self._spark = spark
        self._root = Location(spark, folder)
        self._inserts_only = inserts_only
        self._layout = {
            "schema": schema,
            "keys": list(keys),
            "inserts_only": inserts_only,
        }
        self._stored_schema = f"{schema}, {IS_DELETED} boolean, version bigint"
        self._made_here: dict[str, ManagedFolder] = {}
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> KeyedTable:
        """Open an existing table using its stored schema and keys."""
        layout_file = Location(spark, folder) / _LAYOUT_FILE
        if not layout_file.exists():
            raise FileNotFoundError(f"There is no keyed table in {folder}")
        return cls(spark, folder, **json.loads(layout_file.read_text()))

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return next(self._finished(_CHANGES), -1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        return self._overlay(self._layers(version), self._scan)

    def read_for(
        self, keys_df: DataFrame, version: int | None = None, span_of: str | None = None
    ) -> DataFrame:
        """Like `read`, but return only rows whose first key matches a non-null value in `keys_df`.

        Only the matching buckets are scanned, and each layer is filtered before the merge.
        `span_of` names an additional key column, which must fall between its minimum and maximum
        in `keys_df` for the same value of the first key.
        """
        key, layers = self.keys[0], self._layers(version)
        layer_buckets = {
            str(layer): [entry.name for entry in layer.listing()] for layer in layers
        }
        bucket_counts = {
            int(name.rpartition("of")[2]) for name in chain(*layer_buckets.values())
        }
        if not bucket_counts:
            return self._overlay([], self._scan)
        if span_of:
            bounds = F.min(span_of).alias("least"), F.max(span_of).alias("greatest")
            lookup_df = materialize(keys_df.groupBy(key).agg(*bounds))
        else:
            lookup_df = materialize(keys_df.select(key).distinct())
        buckets = F.explode(
            F.array(*(_bucket(key, n_buckets) for n_buckets in bucket_counts))
        )
        target_buckets = {
            f"bucket={name}"
            for (name,) in lookup_df.select(buckets).distinct().collect()
        }
        lookup_df = broadcast_stored(lookup_df)

        def scan_matching_rows(selected_layers: Sequence[Location]) -> DataFrame:
            folders = [
                layer / name
                for layer in selected_layers
                for name in target_buckets & {*layer_buckets[str(layer)]}
            ]
            df = self._scan(folders)
            join_condition = df[key] == lookup_df[key]
            if span_of:
                join_condition &= df[span_of].between(
                    lookup_df["least"], lookup_df["greatest"]
                )
            return df.join(lookup_df, join_condition, "semi")

        return self._overlay(layers, scan_matching_rows)

    def changes(self, after: int, through: int) -> DataFrame:
        """Return the rows committed in a version range, with ``is_deleted`` and ``version``."""
        versions = self._finished(_CHANGES, after, through)
        return self._scan([self._folder(_CHANGES, v) for v in versions])

    def changed_keys(self, after: int, through: int) -> DataFrame:
        """Return the keys changed in a version range, with one row per key and commit."""
        return self.changes(after, through).select(self.keys)

    def in_buckets(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Repartition about `n_rows` rows to match the storage layout, two partitions per bucket.

        A window partitioned first by `BUCKET` and `BUCKET_PART` shares this shuffle and its own
        sort with a ``bucketed`` commit. Two partitions per bucket leave headroom for skew in the
        first key, but a key is never split, so reduce any key larger than a slice beforehand.
        """
        key = self.keys[0]
        n_buckets = compute_slice_count(self._spark, n_rows)
        n_partitions = 2 * n_buckets
        with_partition_id = df.withColumn(
            BUCKET_PART, _compute_bucket_id(key, n_partitions)
        )
        repartitioned = with_partition_id.repartitionById(n_partitions, BUCKET_PART)
        return repartitioned.withColumn(BUCKET, _bucket(key, n_buckets))

    def commit(
        self,
        changes: DataFrame,
        version: int | None = None,
        n_rows: int = 0,
        bucketed: bool = False,
    ) -> None:
        """Upsert rows with distinct keys, deleting the keys where ``is_deleted`` is true.

        `version` may skip numbers but must be greater than the latest version. `n_rows` is an
        estimated row count that determines the number of buckets. Set `bucketed` for the output of
        `in_buckets` to write it without another shuffle.
        """
        latest = self.version()
        version = latest + 1 if version is None else version
        if version <= latest:
            raise ValueError(
                f"{self._root} is at version {latest}, so {version} cannot be next"
            )
        if latest < 0:
            (self._root / _LAYOUT_FILE).write_text(json.dumps(self._layout))
        self._write(_CHANGES, version, changes, n_rows, bucketed)
        if self._inserts_only:
            return
        base, *deltas = layers = self._layers(version)
        if len(deltas) >= MAX_COMMITS_PER_SNAPSHOT or (
            len(deltas) >= MIN_COMMITS_PER_SNAPSHOT
            and sum(layer.total_size() for layer in deltas) > base.total_size()
        ):
            self._write(
                _SNAPSHOTS, version, self.read(version), self._scan(layers).count()
            )

    def obsolete_folders(self, oldest_needed: int) -> list[str]:
        """List the folders not required to read version `oldest_needed` or later."""
        snapshot_version = next(self._finished(_SNAPSHOTS, through=oldest_needed), -1)
        return [
            str(self._folder(layer_type, v))
            for layer_type in (_CHANGES, _SNAPSHOTS)
            for v in self._finished(layer_type, through=snapshot_version - 1)
        ]

    def expire(self, oldest_needed: int) -> list[str]:
        """Delete the obsolete folders created by this instance and return the remaining ones.

        Folders written by earlier runs are left for external cleanup.
        """
        obsolete = self.obsolete_folders(oldest_needed)
        unmanaged_folders = [
            folder for folder in obsolete if folder not in self._made_here
        ]
        for folder in self._made_here.keys() & set(obsolete):
            self._made_here.pop(folder).remove()
        return unmanaged_folders

    def _overlay(
        self,
        layers: Sequence[Location],
        scan: Callable[[Sequence[Location]], DataFrame],
    ) -> DataFrame:
        if self._inserts_only or len(layers) < 2:
            merged = scan(layers)
        else:
            base = scan(layers[:1])
            changes = scan(layers[1:])
            key = F.struct(*self.keys)
            unchanged = base.join(
                changes.select(key.alias("key")), key == F.col("key"), "anti"
            )
            merged = unchanged.unionByName(
                changes if len(layers) == 2 else self._newest(changes)
            )
        return merged.filter(f"not {IS_DELETED}").select(self.columns)

    def _layers(self, version: int | None) -> list[Location]:
        """Return the latest snapshot, if any, and later commits up to `version`, oldest first."""
        through = math.inf if version is None else version
        snapshot_version = next(self._finished(_SNAPSHOTS, through=through), -1)
        commit_versions = sorted(
            self._finished(_CHANGES, after=snapshot_version, through=through)
        )
        base = (
            [self._folder(_SNAPSHOTS, snapshot_version)]
            if snapshot_version >= 0
            else []
        )
        return base + [self._folder(_CHANGES, v) for v in commit_versions]

    def _finished(
        self, layer_type: str, after: int = -1, through: float = math.inf
    ) -> Iterator[int]:
        """Yield the committed versions of `layer_type` in ``(after, through]``, newest first."""
        versions = sorted(
            (int(entry.name) for entry in (self._root / layer_type).listing()),
            reverse=True,
        )
        in_range = (v for v in versions if after < v <= through)
        return (v for v in in_range if (self._folder(layer_type, v) / _MARKER).exists())

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(self.keys))
        return (
            changes.withColumn("newest", latest_version)
            .filter("version = newest")
            .drop("newest")
        )

    def _write(
        self,
        layer_type: str,
        version: int,
        df: DataFrame,
        n_rows: int,
        bucketed: bool = False,
    ) -> None:
        folder = self._folder(layer_type, version)
        n_buckets = compute_slice_count(self._spark, n_rows)
        if not folder.exists():
            self._made_here[str(folder)] = ManagedFolder(self._spark, str(folder))
        deleted_expr = (
            IS_DELETED if IS_DELETED in df.columns else f"false as {IS_DELETED}"
        )
        if not bucketed:
            df = df.withColumn(BUCKET, _bucket(self.keys[0], n_buckets))
        output_df = df.selectExpr(
            *self.columns, deleted_expr, f"{version}L as version", BUCKET
        )
        if n_buckets > 1 and not bucketed:
            # Unlike a repartition, this lets Spark split the bucket of a hot key.
            output_df = output_df.hint("rebalance", BUCKET)
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(str(folder), mode="overwrite", partitionBy=BUCKET)
        (folder / _MARKER).write_text("")

    def _scan(self, folders: Sequence[Location]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self._spark, [], self._stored_schema)
        reader = self._spark.read.schema(self._stored_schema)
        return reader.parquet(*map(str, folders), recursiveFileLookup=True)

    def _folder(self, layer_type: str, version: int) -> Location:
        return self._root / f"{layer_type}/{version:08}"


def _bucket(key: str, n_buckets: int) -> Column:
    """Return a row's bucket name, e.g. ``3of16``, so listings reveal a layer's bucket count."""
    return F.concat(_compute_bucket_id(key, n_buckets), F.lit(f"of{n_buckets}"))


def _compute_bucket_id(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")
