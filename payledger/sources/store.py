"""A file-based table store with atomic multi-table commits.

An import must commit vouchers together with the statuses that mark them as pushed, but plain
Parquet has no transactions. Each run therefore writes its outputs to new directories, then commits
one small catalog file that lists them. Readers use the latest catalog, so they see all of a run or
none of it, and an interrupted run is safe to retry. Data files are never overwritten or deleted.
A lease serializes runs, so a streaming query and scheduled jobs can share a store.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from payledger.operators.joins import (
    Prefilter,
    join_null_safe,
    keep_all,
    overlay,
    prefilter_by_keys,
)
from payledger.session import MAX_CONCURRENT_JOBS, new_checkpoint_path
from payledger.sources.files import Folder, working_tables
from payledger.sources.lease import exclusive

# In a keyed table, a row with this column set to true marks its key as deleted.
TOMBSTONE_COLUMN = "_removed"
_VERSION_COLUMN = "_version"


class ConcurrentWrite(RuntimeError):
    """The commit failed: this run stalled until its lease expired, and another committed first."""


@dataclass(frozen=True)
class TableEntry:
    """A table's catalog entry. `parts` maps run ids to data directories, oldest first."""

    schema: dict
    format: str
    key: list[str]
    parts: dict[str, str]


@dataclass(frozen=True)
class Catalog:
    """A snapshot of the store after run `run_id`. `base` is the version that run started from."""

    version: int = 0
    base: int = 0
    run_id: str | None = None
    tables: dict[str, TableEntry] = field(default_factory=dict)


class Store:
    """The committed tables under `root`, as of the last `refresh` or run."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the store at `root`, defaulting to a new store in the checkpoint directory."""
        self.spark = spark
        self.root = str(root or new_checkpoint_path(spark, "store")).rstrip("/")
        self._catalogs = Folder(spark, f"{self.root}/_catalog")
        self.refresh()

    @property
    def tables(self) -> dict[str, TableEntry]:
        """The catalog entries by table name."""
        return self._catalog.tables

    def refresh(self) -> None:
        """Load the latest catalog. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            if self._catalogs.exists(_catalog_filename(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._catalog = self._load(version)

    def read(
        self, name: str, run_id: str | None = None, sieve: Prefilter = keep_all
    ) -> DataFrame:
        """Read a whole table, or only the rows written by `run_id`, even after compaction.

        `sieve` is a prefilter applied at scan time, before row versions are deduplicated. If it
        keeps one version of a row, it must also keep all later versions.
        """
        catalog = self._catalog_after(run_id) if run_id else self._catalog
        table = catalog.tables[name]
        df = self.read_parts(table, [run_id] if run_id else list(table.parts), sieve)
        return (
            df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else df
        )

    def read_parts(
        self, table: TableEntry, run_ids: Sequence[str], sieve: Prefilter = keep_all
    ) -> DataFrame:
        """Read the parts written by `run_ids`, keeping the latest row per key in a keyed table."""
        base_run_id, *delta_run_ids = run_ids
        if not (table.key and delta_run_ids):
            return sieve(self._scan(table, run_ids)).drop(_VERSION_COLUMN)
        # The oldest part is usually by far the largest, so only the later ones are ranked.
        updates_df = sieve(self._scan(table, delta_run_ids))
        if len(delta_run_ids) > 1:
            rank = row_number().over(
                Window.partitionBy(*table.key).orderBy(desc(_VERSION_COLUMN))
            )
            updates_df = (
                updates_df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
            )
        return overlay(
            sieve(self._scan(table, [base_run_id])), updates_df, table.key
        ).drop(_VERSION_COLUMN)

    def find(self, name: str, sieve: Prefilter = keep_all) -> DataFrame | None:
        """Read a table, or return `None` if it does not exist yet."""
        return self.read(name, sieve=sieve) if name in self.tables else None

    def find_keys(self, name: str) -> DataFrame | None:
        """Return a keyed table's keys without the cost of deduplication, or `None` if absent."""
        table = self.tables.get(name)
        return table and self._scan(table, list(table.parts)).select(*table.key)

    def unseen(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not in the table. Column `key[0]` must be non-null.

        Only files overlapping the key range of `df` are scanned, and only matches are shuffled.
        """
        if name not in self.tables:
            return df
        in_range = col(key[0]).between(*df.agg(F.min(key[0]), F.max(key[0])).first())
        existing_keys = prefilter_by_keys(
            self.read(name).filter(in_range).select(*key), df, key
        )
        return join_null_safe(df, existing_keys, key, "left_anti")

    @contextmanager
    def run(self, run_id: str | None = None) -> Iterator["Run"]:
        """Start a run on the latest snapshot and commit its writes unless the block raises.

        Reusing the latest run's id starts from the snapshot before that run and replaces it.
        Earlier runs cannot be replaced because later runs depend on them.
        """
        with self._turn() as check_lease:
            if (
                run_id
                and 0 < self._catalog_after(run_id).version < self._catalog.version
            ):
                raise ValueError(
                    f"run {run_id} is not the latest, so it cannot be replaced"
                )
            with self._run(run_id or uuid.uuid4().hex, check_lease) as run:
                yield run

    def run_once(self, run_id: str, job: Callable[["Run"], None]) -> bool:
        """Execute `job` in a run, or skip it and return `False` if `run_id` is already committed."""
        with self._turn() as check_lease:
            if self._catalog_after(run_id).version:
                return False
            with self._run(run_id, check_lease) as run:
                job(run)
        return True

    def compact(self, name: str, newest: int | None = None) -> None:
        """Compact a table's parts into one. `newest` limits this to the most recent N parts."""
        with self.run() as run:
            run.merge_parts(name, newest)

    @contextmanager
    def _turn(self) -> Iterator[Callable[[], None]]:
        with exclusive(
            self.spark, f"{self.root}/_leases/store", wait=True
        ) as check_lease:
            self.refresh()
            yield check_lease

    @contextmanager
    def _run(self, run_id: str, check_lease: Callable[[], None]) -> Iterator["Run"]:
        committed_catalog = self._catalog
        base = (
            self._load(committed_catalog.base)
            if run_id == committed_catalog.run_id
            else committed_catalog
        )
        self._catalog, version = base, committed_catalog.version + 1
        try:
            with working_tables(self.spark) as materialize_table, ThreadPoolExecutor(
                MAX_CONCURRENT_JOBS
            ) as pool:
                run = Run(self, run_id, version, pool, materialize_table)
                yield run
                tables = base.tables | run.finish_writes()
            check_lease()
            if base.run_id:
                marker_path = f"{_run_markers_path(base.run_id)}/{base.version:012d}"
                self._catalogs.publish(self._catalogs.create(), marker_path)
            new_catalog = Catalog(version, base.version, run_id, tables)
            temp_name = self._catalogs.create(json.dumps(asdict(new_catalog)))
            if not self._catalogs.publish(temp_name, _catalog_filename(version)):
                raise ConcurrentWrite(
                    f"{self.root} changed during run {run_id}; start it again"
                )
            committed_catalog = new_catalog
        finally:
            self._catalog = committed_catalog

    def _catalog_after(self, run_id: str) -> Catalog:
        """Return the catalog committed by `run_id`, or an empty catalog if there is none.

        An earlier run is located through the marker file written by the run that followed it.
        """
        if run_id == self._catalog.run_id:
            return self._catalog
        return self._load(
            int(self._catalogs.last_name(f"{_run_markers_path(run_id)}/*") or 0)
        )

    def _load(self, version: int) -> Catalog:
        if version == 0:
            return Catalog()
        metadata = json.loads(self._catalogs.read(_catalog_filename(version)))
        tables = {
            name: TableEntry(**entry) for name, entry in metadata.pop("tables").items()
        }
        return Catalog(**metadata, tables=tables)

    def _scan(self, table: TableEntry, run_ids: Sequence[str]) -> DataFrame:
        paths = [f"{self.root}/{table.parts[run_id]}" for run_id in run_ids]
        return self.spark.read.load(
            paths, table.format, StructType.fromJson(table.schema)
        )


class Run:
    """The outputs of one run, one write per table. Writes start immediately and run concurrently.

    `keep` materializes an intermediate result for the duration of the run. This gives Spark its
    size, so a small change set can be joined to a large table without shuffling that table.
    """

    def __init__(
        self,
        store: Store,
        run_id: str,
        version: int,
        pool: ThreadPoolExecutor,
        keep: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.keep = keep
        self._store = store
        self._id = run_id
        self._version = version
        self._pool = pool
        self._part = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        self._writes: dict[str, Future[TableEntry]] = {}

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self._write(name, df, (), "parquet", self._earlier_parts(name))

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows by key, without rewriting existing data."""
        self._write(name, df, key, "parquet", self._earlier_parts(name))

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet", **options: str
    ) -> None:
        """Replace the table's contents with `df`. `options` are passed to the `DataFrameWriter`."""
        self._write(name, df, (), file_format, {}, **options)

    def merge_parts(self, name: str, newest: int | None) -> None:
        """Compact a table's `newest` parts, or all of them, into a single part."""
        table = self._store.tables[name]
        run_ids = list(table.parts)
        start = -newest if newest else 0
        retained_parts = {run_id: table.parts[run_id] for run_id in run_ids[:start]}
        df = self._store.read_parts(table, run_ids[start:])
        self._write(name, df, table.key, table.format, retained_parts)

    def read_back(self, name: str) -> DataFrame:
        """Wait for this run's write to a table to finish, then read the rows it wrote."""
        return self._store.read_parts(self._writes[name].result(), [self._id])

    def folder_of(self, name: str) -> str:
        """Return this run's output directory for a table, relative to the store root."""
        return f"{name}/{self._part}"

    def finish_writes(self) -> dict[str, TableEntry]:
        """Wait for all submitted writes and return their catalog entries."""
        return {name: future.result() for name, future in self._writes.items()}

    def _earlier_parts(self, name: str) -> dict[str, str]:
        return self._store.tables[name].parts if name in self._store.tables else {}

    def _write(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        file_format: str,
        retained_parts: dict[str, str],
        **options: str,
    ) -> None:
        if name in self._writes:
            raise ValueError(f"run {self._id} has already written {name}")
        if key:
            df = df.withColumn(_VERSION_COLUMN, lit(self._version))
        part_dir = self.folder_of(name)

        def write_part() -> TableEntry:
            df.write.save(f"{self._store.root}/{part_dir}", file_format, **options)
            return TableEntry(
                df.schema.jsonValue(),
                file_format,
                list(key),
                retained_parts | {self._id: part_dir},
            )

        self._writes[name] = self._pool.submit(
            inheritable_thread_target(self._store.spark)(write_part)
        )


def _catalog_filename(version: int) -> str:
    return f"{version:08d}.json"


def _run_markers_path(run_id: str) -> str:
    return f"runs/{hashlib.sha256(run_id.encode()).hexdigest()}"
