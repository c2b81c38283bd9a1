"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch is written to its own directory and is committed only once its marker file exists. As a result,
readers never see a partial batch, an interrupted batch is rewritten, and replaying a committed one is idempotent.
Each table must have one writer at a time.
"""

import json
import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    substring,
    substring_index,
)

from doorstep import folders
from doorstep.operators.columns import union_all
from doorstep.operators.duplicates import get_latest_records
from doorstep.operators.joins import broadcast_if_small, lookup_join
from doorstep.scratch import materialize

log = logging.getLogger(__name__)

DELETED = "_deleted"
# Snapshots compact files below this size even if unchanged, so that small files do not accumulate.
MIN_SHARED_FILE_BYTES = 4 << 20
# Above this many changed keys, readers first filter to those already in the base, since many may be inserts.
MAX_UNSIFTED_KEYS = 100_000
_BATCH = "_batch"
_FILE = "_file"
_FILE_BYTES = "_file_bytes"
_MAX_KEY_RANGES = 16
_PREFIX_LENGTHS = range(1, 17)


class BatchLog:
    """An append-only table of batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._schema = None

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        markers = folders.list_names(self.spark, f"{self.root}/_complete")
        return sorted(
            batch_id
            for batch_id in map(int, markers)
            if before is None or batch_id < before
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as this batch unless the batch is already committed, and return its stored rows."""
        marker = f"{self.root}/_complete/{batch_id}"
        if folders.exists(self.spark, marker):
            # Streaming state is saved only when a batch is evaluated, so a replayed batch must still run.
            df.write.format("noop").mode("overwrite").save()
            log.warning(
                "Batch %d of %s was already stored and is left as it is",
                batch_id,
                self.root,
            )
        else:
            df.write.mode("overwrite").parquet(self.folder(batch_id))
            folders.touch(self.spark, marker)
            self._schema = df.schema
            log.info("Stored batch %d of %s", batch_id, self.root)
        return self.read([batch_id])

    def read(
        self, batch_ids: Sequence[int] | None = None, extra_files: Sequence[str] = ()
    ) -> DataFrame:
        """Read the given batches (default: all committed), plus any ``extra_files`` with the same schema."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            raise FileNotFoundError(f"No batch has been stored in {self.root}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*map(self.folder, batch_ids), *extra_files)
        self._schema = df.schema
        return df

    def folder(self, batch_id: int) -> str:
        return f"{self.root}/batch-{batch_id:08d}"


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch stores only its changed rows.

    Reads merge the changes into the latest snapshot, and a snapshot is taken every ``snapshot_every``
    batches. It rewrites only files that are small or contain a changed key, and shares the rest with the previous
    snapshot. Every file is sorted by key, so lookups skip the row groups and pages of other keys. This class
    never deletes files; ``superseded`` lists the paths that can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self._spark, self._root = spark, root
        self.keys = list(keys)
        self.changes = BatchLog(spark, f"{root}/changes")
        self._snapshots = BatchLog(spark, f"{root}/snapshots")
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df`` (one row per key) and return the stored batch. Rows flagged ``DELETED`` are tombstones."""
        committed_ids = self.changes.batch_ids()
        if batch_id not in committed_ids and batch_id < max(
            committed_ids, default=batch_id
        ):
            raise ValueError(
                f"Batch {batch_id} comes after batch {committed_ids[-1]}; ids must ascend"
            )
        stored_df = self.changes.append(df.sortWithinPartitions(self.keys), batch_id)
        last_snapshot_id = max(self._snapshots.batch_ids(), default=-1)
        if (
            sum(last_snapshot_id < n <= batch_id for n in {*committed_ids, batch_id})
            >= self._snapshot_every
        ):
            self._take_snapshot(batch_id)
        return stored_df

    def read(
        self, before: int | None = None, in_first_batch: Column | None = None
    ) -> DataFrame:
        """Return the current table state, or the state prior to batch ``before``.

        If changed rows indicate whether their key exists in the first batch, pass that predicate as
        ``in_first_batch``. Until the first snapshot, it avoids scanning the table for the changed keys.
        """
        base_df, deltas = self._versions(before)
        in_base = None if self._snapshots.batch_ids(before) else in_first_batch
        return self._overlay(base_df, deltas, in_base).drop(DELETED)

    def look_up(
        self,
        wanted: DataFrame,
        before: int | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the rows of ``read`` that match ``wanted``, which holds distinct values of the leading key columns.

        If ``columns`` is given, only those columns and the keys are read. Spark cannot prune the others afterwards,
        because the latest version of each key is selected as a whole row.
        """
        base_df, deltas = self._versions(before)
        candidates_df = union_all([base_df, *deltas]).filter(
            build_range_predicate(wanted, self.keys[0])
        )
        if columns is not None:
            candidates_df = candidates_df.drop(
                *set(candidates_df.columns) - {*self.keys, *columns, DELETED, _BATCH}
            )
        matched_df = lookup_join(candidates_df, wanted, wanted.columns, "left_semi")
        return _get_active_rows(
            self._newest(matched_df) if deltas else matched_df
        ).drop(DELETED)

    def columns(self, before: int | None = None) -> list[str]:
        """Return the column names of ``read`` without scanning any rows."""
        base_df, _ = self._versions(before)
        return base_df.drop(DELETED, _BATCH).columns

    def accumulate(
        self, df: DataFrame, agg_exprs: Sequence[Column], batch_id: int
    ) -> DataFrame:
        """Aggregate ``df`` with the existing row for each of its keys using ``agg_exprs``, and upsert the result."""
        if self.changes.batch_ids(before=batch_id):
            df = union_all(
                [df, self.look_up(df.select(self.keys).distinct(), before=batch_id)]
            )
        return self.upsert(df.groupBy(self.keys).agg(*agg_exprs), batch_id)

    def superseded(self) -> list[str]:
        """List the paths that are not needed to read from the second-latest snapshot onward.

        Directories are listed whole, unless some of their files are still shared; then only the unused files are.
        """
        min_retained_id = [-1, -1, *self._snapshots.batch_ids()][-2]
        shared_paths = set(self._shared_paths(min_retained_id))
        unused_paths = []
        for batch_log in (self.changes, self._snapshots):
            for folder in map(
                batch_log.folder, batch_log.batch_ids(before=min_retained_id)
            ):
                files = {
                    f"{folder}/{name}"
                    for name in folders.list_names(self._spark, folder)
                }
                unused_paths += (
                    sorted(files - shared_paths) if files & shared_paths else [folder]
                )
        return unused_paths

    def _take_snapshot(self, batch_id: int) -> None:
        """Write the manifest of shared files, then rewrite all other rows. A retry reuses an existing manifest."""
        base_df, deltas = self._versions(before=batch_id + 1)
        with_metadata_df = base_df.withColumns(
            {
                _FILE: substring_index("_metadata.file_path", "/", -3),
                _FILE_BYTES: col("_metadata.file_size"),
            }
        )
        if not folders.exists(self._spark, self._listing(batch_id)):
            large_file_df = with_metadata_df.filter(
                col(_FILE_BYTES) >= MIN_SHARED_FILE_BYTES
            )
            changed_keys = union_all([base_df.limit(0), *deltas]).select(self.keys)
            affected_df = lookup_join(
                large_file_df, changed_keys, self.keys, "left_semi"
            )
            unchanged_files = (
                large_file_df.select(_FILE)
                .distinct()
                .subtract(affected_df.select(_FILE).distinct())
            )
            folders.write_text(
                self._spark,
                self._listing(batch_id),
                json.dumps([file for (file,) in unchanged_files.collect()]),
            )
        rewrite_df = with_metadata_df.filter(
            ~col(_FILE).isin(self._shared_files(batch_id))
        ).drop(_FILE, _FILE_BYTES)
        self._snapshots.append(
            self._overlay(rewrite_df, deltas).orderBy(self.keys), batch_id
        )

    def _listing(self, snapshot_id: int) -> str:
        return f"{self._snapshots.root}/_shared/{snapshot_id}"

    def _shared_files(self, snapshot_id: int) -> list[str]:
        """Return the earlier files that a snapshot reuses, relative to the root so that the table can be moved."""
        manifest = self._listing(snapshot_id)
        return (
            json.loads(folders.read_text(self._spark, manifest))
            if folders.exists(self._spark, manifest)
            else []
        )

    def _shared_paths(self, snapshot_id: int) -> list[str]:
        return [f"{self._root}/{file}" for file in self._shared_files(snapshot_id)]

    def _versions(self, before: int | None) -> tuple[DataFrame, list[DataFrame]]:
        """Return the base (the latest snapshot, or else the first batch) and the change batches after it."""
        batch_ids = self.changes.batch_ids(before)
        snapshot_ids = self._snapshots.batch_ids(before)
        base_ids = snapshot_ids[-1:] or batch_ids[:1]
        if snapshot_ids:
            base_df = self._snapshots.read(
                base_ids, self._shared_paths(snapshot_ids[-1])
            )
        else:
            base_df = self.changes.read(base_ids)
        deltas = [
            self.changes.read([n]).withColumn(_BATCH, lit(n))
            for n in batch_ids
            if n > base_ids[0]
        ]
        return base_df.withColumn(_BATCH, lit(base_ids[0])), deltas

    def _overlay(
        self, base_df: DataFrame, deltas: list[DataFrame], in_base: Column | None = None
    ) -> DataFrame:
        if not deltas:
            return _get_active_rows(base_df)
        changes_df = union_all(deltas)
        unchanged_df = lookup_join(
            base_df,
            self._replacing_keys(base_df, changes_df, in_base),
            self.keys,
            "left_anti",
        )
        return _get_active_rows(
            union_all(
                [
                    unchanged_df,
                    self._newest(changes_df) if len(deltas) > 1 else changes_df,
                ]
            )
        )

    def _replacing_keys(
        self, base_df: DataFrame, changes_df: DataFrame, in_base: Column | None
    ) -> DataFrame:
        """Return the keys to anti-join against ``base_df``. If they can be broadcast, its full rows are not shuffled."""
        changed_keys = changes_df.select(self.keys)
        if changed_keys.count() <= MAX_UNSIFTED_KEYS:
            return broadcast(changed_keys)
        if in_base is None:
            existing_keys = lookup_join(
                base_df.select(self.keys), changed_keys, self.keys, "left_semi"
            )
        else:
            existing_keys = changes_df.filter(in_base).select(self.keys).distinct()
        return broadcast_if_small(materialize(existing_keys))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return get_latest_records(versions_df, self.keys, col(_BATCH))


def build_range_predicate(wanted: DataFrame, key_name: str) -> Column:
    """Build a Parquet pushdown predicate from a few ranges that cover the ``key_name`` values in ``wanted``.

    Values are grouped by the longest prefix that yields few groups. IDs that increase over time then produce narrow
    ranges, and one old ID among recent ones gets its own range instead of widening theirs to the full history.
    """
    key = col(key_name)
    dtype = wanted.schema[key_name].dataType
    prefixes = [substring(key.cast("string"), 1, length) for length in _PREFIX_LENGTHS]
    counts = wanted.agg(
        *(approx_count_distinct(prefix, 0.2) for prefix in prefixes)
    ).first()
    longest_prefix = [
        lit(""),
        *(
            prefix
            for prefix, count in zip(prefixes, counts)
            if count <= _MAX_KEY_RANGES
        ),
    ][-1]
    bounds = (
        wanted.groupBy(longest_prefix)
        .agg(F.min(key).cast("string"), F.max(key).cast("string"))
        .collect()
    )
    ranges = (
        key.between(lit(low).cast(dtype), lit(high).cast(dtype))
        for _, low, high in bounds
        if low is not None
    )
    return reduce(or_, ranges, key.isNull())


def _get_active_rows(df: DataFrame) -> DataFrame:
    if DELETED in df.columns:
        df = df.filter(~col(DELETED).eqNullSafe(True))
    return df.drop(_BATCH)
