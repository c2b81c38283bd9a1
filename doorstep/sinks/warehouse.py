"""A warehouse of Parquet tables that are replaced atomically and stay readable during writes.

Writes to a table alternate between two folders and never touch the active one. A small manifest records the
current folders and schemas, and writing the next manifest version commits any number of tables at once. A failed
job therefore leaves the previous load intact. A warehouse supports only one writer job at a time.
"""

import json
import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from doorstep import folders
from doorstep.operators.columns import literal_name, union_all
from doorstep.session import run_concurrently

log = logging.getLogger(__name__)

QUARANTINE, QUALITY = "_quarantine/", "_quality/"
_SWAP_LOCK = Lock()


@dataclass(frozen=True)
class Warehouse:
    """Reads, replaces and lists the tables under ``root``, including Parquet folders that are not in the manifest."""

    spark: SparkSession
    root: str
    _area: str = ""
    _staged: dict[str, dict | None] | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def has_table(self, name: str) -> bool:
        return self._area + name in self._entries() or folders.exists(
            self.spark, self.path(self._area + name)
        )

    def table_names(self) -> list[str]:
        """List the bronze, silver and gold tables, excluding internal names that start with "_" or "."."""
        managed_names = (
            name.removeprefix(self._area)
            for name in self._entries()
            if name.startswith(self._area)
        )
        names = {*managed_names, *folders.list_names(self.spark, self.path(self._area))}
        return sorted(name for name in names if not name.startswith(("_", ".")))

    @property
    def quarantine(self) -> "Warehouse":
        """The namespace that records rejected files and rows, separate from the medallion layers."""
        return replace(self, _area=QUARANTINE)

    @property
    def quality(self) -> "Warehouse":
        """The namespace for data-quality reports."""
        return replace(self, _area=QUALITY)

    def scan_table(self, name: str) -> DataFrame:
        """Read a table's current snapshot, which stays readable until the table is replaced a second time."""
        return self.scan_tables([name])[name]

    def scan_tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables from one consistent snapshot, keyed by name."""
        entries, tables = self._entries(), {}
        for name in names:
            entry = entries.get(self._area + name)
            tables[name] = (
                self._open(entry)
                if entry
                else self.spark.read.parquet(self.path(self._area + name))
            )
        return tables

    @contextmanager
    def load(self) -> Iterator["Warehouse"]:
        """Yield a transactional view whose changes are committed atomically only if the ``with`` block succeeds."""
        if self._staged is not None:
            yield self
            return
        txn = replace(self, _staged={})
        yield txn
        with _SWAP_LOCK:
            next_manifest_path = self.path(f"_manifests/{self._manifest()[0] + 1:010d}")
            folders.write_text(
                self.spark, next_manifest_path, json.dumps(txn._entries())
            )
        log.info(
            "Replaced %s in %s",
            ", ".join(sorted(filter(txn._staged.get, txn._staged))),
            self.root,
        )

    def replace_table(
        self, df: DataFrame, name: str, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table."""
        output_df = df.hint("rebalance", partition_by) if partition_by else df
        return self.link_table(
            name, [self._write(output_df, name, partition_by)], df.schema
        )

    def link_table(
        self, name: str, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Register the Parquet folders ``paths`` under the root as a table, and return it."""
        entry = {
            "folders": [path.removeprefix(self.path("")) for path in paths],
            "schema": schema.jsonValue(),
        }
        with self.load() as txn:
            txn._staged[self._area + name] = entry
        return self._open(entry)

    def unlist_table(self, name: str) -> None:
        """Remove a table from the manifest, if present, so that it cannot be mistaken for part of a later load."""
        with self.load() as txn:
            txn._staged[self._area + name] = None

    def publish_tables(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently, commit them atomically, and return the stored tables."""
        partition_by = partition_by or {}
        with self.load() as txn:
            writes = (
                partial(txn.replace_table, df, name, partition_by.get(name))
                for name, df in tables.items()
            )
            return dict(zip(tables, run_concurrently(self.spark, writes)))

    def split_into_tables(
        self,
        df: DataFrame,
        selections: Mapping[str, tuple[Column, Sequence[Column | str]]],
    ) -> dict[str, DataFrame]:
        """Publish several tables atomically, each defined by a filter condition and a projection of ``df``.

        ``df`` is computed and written only once. Each row is routed to the first table whose condition it
        matches. Columns with the same name must have the same type in all tables.
        """
        schemas = {
            name: df.select(*columns).schema
            for name, (_, columns) in selections.items()
        }
        table_index = coalesce(
            *(
                when(condition, i)
                for i, (condition, _) in enumerate(selections.values())
            )
        )
        row_structs = {
            f"row_{i}": when(table_index == i, struct(*columns))
            for i, (_, columns) in enumerate(selections.values())
        }
        source_columns = {}
        for struct_name, schema in zip(row_structs, schemas.values()):
            for name in schema.names:
                source_columns.setdefault(name, []).append(col(struct_name)[name])
        merged_columns = (
            coalesce(*columns).alias(name) for name, columns in source_columns.items()
        )
        wide_df = (
            df.withColumns(row_structs)
            .select(*merged_columns, table_index.alias("table"))
            .filter(col("table").isNotNull())
        )

        folder = self._write(wide_df, next(iter(selections)), "table")
        stored_tables = {}
        with self.load() as txn:
            for i, (name, schema) in enumerate(schemas.items()):
                folders.make_folder(self.spark, f"{folder}/table={i}")
                stored_tables[name] = txn.link_table(
                    name, [f"{folder}/table={i}"], schema
                )
        return stored_tables

    def table_census(self) -> DataFrame:
        """Return the layer and row count of every stored table. Names with an unknown prefix default to gold."""
        name = col("table_name")
        layer = when(name.startswith("bronze"), "bronze").when(
            name.startswith("silver"), "silver"
        )
        counts_df = count_table_rows(self.spark, self.scan_tables(self.table_names()))
        return counts_df.select(layer.otherwise("gold").alias("layer"), "*")

    def _manifest(self) -> tuple[int, dict[str, dict]]:
        versions = list(
            filter(str.isdigit, folders.list_names(self.spark, self.path("_manifests")))
        )
        if not versions:
            return 0, {}
        return int(versions[-1]), json.loads(
            folders.read_text(self.spark, self.path(f"_manifests/{versions[-1]}"))
        )

    def _entries(self) -> dict[str, dict]:
        return {
            name: entry
            for name, entry in (self._manifest()[1] | (self._staged or {})).items()
            if entry
        }

    def _open(self, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        df = self.spark.read.schema(schema).parquet(*map(self.path, entry["folders"]))
        return (
            df
            if df.columns == schema.names
            else df.select(*map(literal_name, schema.names))
        )

    def _write(self, df: DataFrame, name: str, partition_by: str | None) -> str:
        """Write to the table's first folder that no committed or staged table references, and return its path."""
        entries = [*self._manifest()[1].values(), *self._entries().values()]
        active_paths = [
            f"{folder}/" for entry in entries for folder in entry["folders"]
        ]
        candidate_paths = (f"_tables/{self._area}{name}/{slot}" for slot in count())
        folder = self.path(
            next(
                path
                for path in candidate_paths
                if not any(active.startswith(f"{path}/") for active in active_paths)
            )
        )
        df.write.option("partitionOverwriteMode", "static").parquet(
            folder, "overwrite", partition_by
        )
        return folder


def count_table_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, with a count of 0 for empty tables."""
    if not tables:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return union_all(
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
