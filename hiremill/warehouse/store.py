"""Parquet tables with atomic multi-table commits.

Every write goes to a new directory, ``<layer>/<table>/write=<id>``, and nothing is overwritten.
A numbered manifest in ``_releases`` lists the directories that make up each table. Creating the
manifest atomically commits all of a job's writes along with its progress checkpoint; until then,
readers see the previous release.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hiremill.functions.aggregates import row_count, total
from hiremill.operators.joins import (
    prefilter_by_join_keys,
    prevent_large_broadcast,
    union_all,
)
from hiremill.session import apply_required_settings
from hiremill.warehouse.files import Folder
from hiremill.warehouse.tables import DATA_TABLES, FIRST_RELEASE, Table, empty_dataframe

# Above this number of parts, a table's recent small parts are compacted.
MAX_PARTS = 16

Partition = Mapping[str, object]


class ConcurrentReleaseError(RuntimeError):
    """The commit conflicted with a concurrent job. Nothing was published; rerun the job."""


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load: written, skipped as duplicates, and rejected."""

    rows_written: int = 0
    rows_skipped: int = 0
    rows_failed: int = 0


@dataclass(frozen=True)
class Part:
    """A table's data directory: either a managed write or adopted (external) Parquet files.

    For an upsert, ``replaces`` is the ID of the write that holds the keys of the superseded rows.
    The row count, ``rows``, is recorded only for parts that cover an entire managed write.
    """

    write: str = ""
    partition: str = ""
    replaces: str = ""
    adopted: str = ""
    rows: int = 0

    def within(self, partitions: Iterable[Partition]) -> bool:
        """Return whether this part matches all column values of any given partition spec."""
        segments = set(self.partition.split("/"))
        return any(
            segments >= {f"{k}={v}" for k, v in spec.items()} for spec in partitions
        )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all warehouse timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


class Warehouse:
    """The tables stored under ``root``, a directory on any file system shared by the cluster."""

    def __init__(
        self, spark: SparkSession, root: str, clock: Callable[[], datetime] = utc_now
    ) -> None:
        self.spark = apply_required_settings(spark)
        self.folder = Folder(spark, root)
        self.root = self.folder.root
        self.clock = clock
        self._last_seen = 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest release, isolated from later commits.

        Manifests are listed only until a release is found. Newer ones are then probed by number.
        """
        number = self._last_seen
        if not number and (
            latest_manifest := self.folder.last_matching("_releases/*.json")
        ):
            number = self._load(latest_manifest).number
        while self.folder.is_file(_release_file(number + 1)):
            number += 1
        self._last_seen = number
        return self.snapshot_at(number)

    def snapshot_at(self, number: int) -> Snapshot:
        """Return a snapshot of the given release. Its data directories must still exist."""
        return (
            self._load(_release_file(number))
            if number
            else Snapshot(self, 0, {}, {}, {})
        )

    def superseded_folders(self, releases_kept: int) -> list[str]:
        """List managed directories that retained releases no longer use. Nothing is deleted."""
        if releases_kept < 1:
            raise ValueError("the latest release is always kept")
        dirs = [
            self._load(name).folders()
            for name in self.folder.matching("_releases/*.json")
        ]
        return sorted(
            set().union(*dirs[:-releases_kept]).difference(*dirs[-releases_kept:])
        )

    def _load(self, name: str) -> Snapshot:
        state = json.loads(self.folder.read(name))
        parts = {
            path: [Part(**spec) for spec in specs]
            for path, specs in state["parts"].items()
        }
        return Snapshot(
            self, state["number"], state["definitions"], parts, state["progress"]
        )

    def read(self, table: Table, **partition: object) -> DataFrame:
        """Read a published table. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(table, **partition)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage the writes in a ``with`` block and publish them if it exits without an error."""
        pending_release = self.begin()
        yield pending_release
        pending_release.publish()

    def begin(self) -> Release:
        """Start the next release."""
        return Release(self.snapshot())

    def create_tables(self, tables: Iterable[Table] = DATA_TABLES) -> list[str]:
        """Create any missing tables as empty tables and return their paths."""
        with self.release() as release:
            missing_tables = [
                table for table in tables if table.path not in release.parts
            ]
            for table in missing_tables:
                release.set_parts(table, [])
        return [table.path for table in missing_tables]

    def adopt(self, locations: Mapping[Table, str]) -> None:
        """Initialize empty tables from external Parquet data, read in place and never modified."""
        with self.release() as release:
            for table, location in locations.items():
                if table.partition_by:
                    raise ValueError(
                        f"{table.path} is partitioned and must be loaded by a job"
                    )
                if not release.parts_of(table):
                    release.set_parts(table, [Part(adopted=location)])


@dataclass
class Snapshot:
    """The tables as of one release, and the job checkpoints (``progress``) published with them."""

    warehouse: Warehouse
    number: int
    definitions: dict[str, dict]
    parts: dict[str, list[Part]]
    progress: dict[str, object]

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read and write the tables."""
        return self.warehouse.spark

    def parts_of(self, table: Table) -> list[Part]:
        """Return the table's parts, oldest first."""
        return self.parts.get(table.path, [])

    def folders(self) -> set[str]:
        """Return the managed directories referenced by this snapshot."""
        return {
            f"{self.warehouse.root}/{path}/write={write_id}"
            for path, parts in self.parts.items()
            for part in parts
            for write_id in (part.write, part.replaces)
            if write_id
        }

    def read(self, table: Table, **partition: object) -> DataFrame:
        """Read the table, pruning partitions that don't match the given partition values."""
        if not set(partition) <= set(table.partition_by):
            raise ValueError(f"{table.path} is partitioned by {table.partition_by}")
        parts = [part for part in self.parts_of(table) if part.within([partition])]
        return self._current(table, parts).selectExpr(*table.columns)

    def read_written_after(self, table: Table, number: int) -> DataFrame:
        """Read the parts written after release ``number``, without opening any other files."""
        min_id = _release_label(number + 1)
        parts = [
            part
            for part in self.parts_of(table)
            if (part.write or part.replaces) >= min_id
        ]
        return self._current(table, parts).selectExpr(*table.columns)

    def read_matching(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Read the rows whose key is in ``batch_df``, prefiltering to reduce the shuffle."""
        candidates = self._current(table, self.parts_of(table), batch_df).selectExpr(
            *table.columns
        )
        keys = prevent_large_broadcast(batch_df.select(*table.key))
        return candidates.join(keys, list(table.key), "left_semi")

    def read_flagging_new(self, table: Table, since: Snapshot) -> DataFrame:
        """Read the table with an ``is_new`` flag for rows written after the ``since`` snapshot."""
        parts = self.parts_of(table)
        new_writes = {
            part.write for part in set(parts) - set(since.parts_of(table)) if part.write
        }
        flagged = self._current(table, parts).withColumn(
            "is_new", col("write").isin(new_writes)
        )
        return flagged.selectExpr(*table.columns, "is_new")

    def row_counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of each table."""
        return union_all(
            self._row_count(table).select(
                lit(table.name).alias("table_name"), "row_count"
            )
            for table in tables
        )

    def register_views(self, tables: Iterable[Table] = DATA_TABLES) -> None:
        """Register the tables as temporary views with names such as ``core_vacancies``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(f"{table.layer}_{table.name}")

    def _row_count(self, table: Table) -> DataFrame:
        """Count rows, using manifest counts to skip scans unless upserts may supersede rows."""
        parts, known_count = self.parts_of(table), 0
        if not any(part.replaces for part in parts):
            known_count = sum(part.rows for part in parts)
            parts = [part for part in parts if not part.rows]
        return self._current(table, parts).select(
            (F.count("*") + known_count).alias("row_count")
        )

    def _current(
        self, table: Table, parts: list[Part], batch_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the parts with their ``write`` ID, excluding rows superseded by later upserts."""
        dfs = []
        if external_paths := [part.adopted for part in parts if part.adopted]:
            external_df = self.spark.read.schema(table.schema).parquet(*external_paths)
            dfs.append(external_df.withColumn("write", lit("")))
        if managed_paths := [
            f"{part.write}/{part.partition}" for part in parts if part.write
        ]:
            dfs.append(self._scan(table, managed_paths))
        if not dfs:
            return empty_dataframe(self.spark, f"{table.schema}, write STRING")
        stored_df = union_all(dfs)
        if batch_df is not None:
            stored_df = prefilter_by_join_keys(stored_df, batch_df, *table.key)
        if key_writes := [part.replaces for part in parts if part.replaces]:
            upsert_keys_df = self._scan(table, key_writes).alias("later")
            if batch_df is not None:
                upsert_keys_df = prevent_large_broadcast(upsert_keys_df)
            key_conditions = [
                expr(f"stored.{column} = later.{column}") for column in table.key
            ]
            is_superseded = [*key_conditions, expr("stored.write < later.write")]
            return stored_df.alias("stored").join(
                upsert_keys_df, is_superseded, "left_anti"
            )
        return stored_df

    def _scan(self, table: Table, write_paths: list[str]) -> DataFrame:
        base = f"{self.warehouse.root}/{table.path}"
        reader = self.spark.read.schema(f"{table.schema}, write STRING").option(
            "basePath", base
        )
        return reader.parquet(
            *(f"{base}/write={write_path}" for write_path in write_paths)
        )


class Release(Snapshot):
    """An open transaction for the next release. Only it can read its writes until it is published.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot) -> None:
        super().__init__(
            base.warehouse,
            base.number + 1,
            dict(base.definitions),
            dict(base.parts),
            dict(base.progress),
        )
        self.base = base
        self.load_time = base.warehouse.clock()
        self.written: set[Table] = set()
        self._writes = itertools.count()

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows to the table and return the number written."""
        parts, count = self._write(table, rows)
        self.set_parts(table, self.parts_of(table) + parts)
        return count

    def append_absent(
        self, table: Table, rows: DataFrame, copies: Column | str | None = None
    ) -> LoadCounts:
        """Insert rows with new keys, leaving existing rows as is. ``rows`` must be unique by key.

        ``copies`` is each key's row count before deduplication; duplicates count as skipped.
        """
        existing = prefilter_by_join_keys(
            self.read(table).select(*table.key), rows, *table.key
        )
        input_metrics = Observation()
        new_df = (
            rows.join(
                existing.withColumn("_stored", lit(True)), list(table.key), "left"
            )
            .observe(
                input_metrics, total(lit(1) if copies is None else copies).alias("rows")
            )
            .filter("_stored IS NULL")
        )
        rows_written = self.append(table, new_df)
        return LoadCounts(rows_written, input_metrics.get["rows"] - rows_written)

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number written."""
        parts, count = self._write(table, rows)
        self.set_parts(table, parts)
        return count

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Iterable[Partition]
    ) -> int:
        """Overwrite the given partitions with ``rows``, leaving other partitions unchanged."""
        partitions = list(partitions)
        if len(partitions) > 1:
            rows = table.clustered(rows)
        parts, count = self._write(table, rows)
        if unexpected := [
            part.partition for part in parts if not part.within(partitions)
        ]:
            raise ValueError(
                f"{table.path}: rows outside the replaced partitions: {unexpected}"
            )
        retained_parts = [
            part for part in self.parts_of(table) if not part.within(partitions)
        ]
        self.set_parts(table, retained_parts + parts)
        return count

    def merge(
        self, table: Table, rows: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, rewriting the whole table (copy-on-write).

        Pass ``keys`` to list the keys to replace explicitly; those without a new row are deleted.
        """
        keys = (rows if keys is None else keys).select(*table.key)
        unchanged_df = self.read(table).join(keys, list(table.key), "left_anti")
        merged_df = unchanged_df.unionByName(table.conform(rows, self.load_time))
        self.replace(table.without_length_limits(), merged_df)

    def upsert(
        self, table: Table, rows: DataFrame, keys: DataFrame | None = None
    ) -> int:
        """Like ``merge``, but write only the new rows (merge-on-read) and return their count.

        Intended for batches much smaller than the table. ``keys`` must include all keys in ``rows``.
        """
        if table.partition_by:
            raise ValueError(
                f"{table.path} is partitioned; replace its partitions instead"
            )
        self.merge_recent_parts(table)
        return self._upsert_onto(self.parts_of(table), table, rows, keys)

    def merge_recent_parts(self, table: Table) -> None:
        """Compact an unpartitioned table's recent parts to bound the part count across small loads.

        An older part is rewritten only once all newer parts combined have at least as many rows, so
        each row is rewritten about once per doubling of the table. External files are left in place.
        """
        parts = self.parts_of(table)
        if table.partition_by or len(parts) <= MAX_PARTS:
            return
        table = table.without_length_limits()
        older = parts[:-2]
        recent = parts[-2:]
        while (
            older
            and not older[-1].adopted
            and older[-1].rows <= sum(p.rows for p in recent)
        ):
            recent.insert(0, older.pop())
        rows = self._current(table, recent)
        key_writes = [p.replaces for p in recent if p.replaces]
        if key_writes:
            keys = self._scan(table, key_writes).select(*table.key).distinct()
            self._upsert_onto(older, table, rows, keys)
        else:
            self.set_parts(table, older + self._write(table, rows)[0])

    def _upsert_onto(
        self,
        base_parts: list[Part],
        table: Table,
        rows: DataFrame,
        keys: DataFrame | None,
    ) -> int:
        # Write the keys first so that they supersede older rows but not the new ones.
        key_write_id, key_count = "", 0
        if base_parts and keys is not None:
            key_write_id, key_count = self._save(table, keys.select(*table.key))
        parts, count = self._write(table, rows)
        if base_parts and (count or key_count):
            write_id = parts[0].write if parts else ""
            parts = [Part(write_id, replaces=key_write_id or write_id, rows=count)]
        self.set_parts(table, base_parts + parts)
        return count

    def compact(self, table: Table) -> int:
        """Rewrite the whole table to consolidate the parts left by many small loads."""
        return self.replace(table.without_length_limits(), self.read(table))

    def new_write(self) -> str:
        """Generate a write ID that is unique across attempts. IDs sort in creation order."""
        return f"{_release_label(self.number)}-{next(self._writes):04d}-{uuid.uuid4().hex[:12]}"

    def set_parts(self, table: Table, parts: list[Part]) -> None:
        """Set the parts that make up the table as of this release."""
        self.definitions[table.path] = {
            "schema": table.schema,
            "partition_by": table.partition_by,
        }
        self.parts[table.path] = parts

    def publish(self) -> None:
        """Atomically commit all writes and progress checkpoints.

        Concurrent commits from other jobs are preserved, provided they changed different tables.
        """
        if (self.parts, self.progress) == (self.base.parts, self.base.progress):
            return
        latest = self.warehouse.snapshot()
        parts = _rebase_changes(self.parts, self.base.parts, latest.parts)
        state = {
            "number": latest.number + 1,
            "progress": _rebase_changes(
                self.progress, self.base.progress, latest.progress
            ),
            "definitions": latest.definitions | self.definitions,
            "parts": {
                path: [
                    {k: v for k, v in asdict(part).items() if v} for part in table_parts
                ]
                for path, table_parts in parts.items()
            },
        }
        name = _release_file(latest.number + 1)
        try:
            self.warehouse.folder.add(name, json.dumps(state, indent=1))
        except FileExistsError as error:
            raise ConcurrentReleaseError(
                f"{name} was published at the same moment"
            ) from error

    def _write(self, table: Table, rows: DataFrame) -> tuple[list[Part], int]:
        if FIRST_RELEASE in set(table.columns) - set(rows.columns):
            rows = rows.withColumn(FIRST_RELEASE, lit(self.number))
        write_id, count = self._save(table, table.conform(rows, self.load_time))
        self.written.add(table)
        if not table.partition_by:
            return [Part(write_id, rows=count)] if count else [], count
        write_dir = f"{table.path}/write={write_id}/"
        pattern = write_dir + "/".join(f"{column}=*" for column in table.partition_by)
        partition_dirs = self.warehouse.folder.matching(pattern)
        return [
            Part(write_id, path.removeprefix(write_dir)) for path in partition_dirs
        ], count

    def _save(self, table: Table, rows: DataFrame) -> tuple[str, int]:
        write_id = self.new_write()
        metrics = Observation()
        rows = rows.observe(metrics, row_count("rows"))
        if table.sort_by:
            rows = rows.sortWithinPartitions(*table.sort_by)
        write_dir = f"{self.warehouse.root}/{table.path}/write={write_id}"
        rows.write.parquet(write_dir, partitionBy=list(table.partition_by) or None)
        return write_id, metrics.get["rows"]


def _rebase_changes(pending: dict, base: dict, latest: dict) -> dict:
    """Apply the changes between ``base`` and ``pending`` to ``latest``, raising on conflicts."""
    changed = {
        name
        for name in pending.keys() | base.keys()
        if pending.get(name) != base.get(name)
    }
    if conflicts := sorted(
        name for name in changed if latest.get(name) != base.get(name)
    ):
        raise ConcurrentReleaseError(
            f"another job changed {', '.join(conflicts)} meanwhile"
        )
    retained = {name: value for name, value in latest.items() if name not in changed}
    return retained | {
        name: value for name, value in pending.items() if name in changed
    }


def _release_label(number: int) -> str:
    return f"{number:010d}"


def _release_file(number: int) -> str:
    return f"_releases/{_release_label(number)}.json"
