"""Atomic loads into a directory of Parquet tables.

One batch of files updates the ledger, the facts and both rollups, and a failure between two of
these writes must not be visible. So a load never modifies existing files. It writes new folders,

    <store>/<table>/load-<number>-<random>/date=<yyyy-MM-dd>/part-*.parquet

and finally a commit file, ``<store>/_receipts/<number>.json``, which lists the folders that now
make up each table. Readers use the latest commit. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession

from hopgauge.functions import clock, count_where, named_columns
from hopgauge.session import write_partitioned
from hopgauge.store.folders import Folder
from hopgauge.store.tables import Table

log = logging.getLogger(__name__)

_UNDATED_PARTITION = "all"
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class LoadCommit:
    """The commit metadata of a completed load.

    Attributes:
        number: Load sequence number, starting at 1; 0 for an empty store.
        counts: The number of rows this load wrote per table, plus any other counters.
        finished: The last committed batch ID for each job.
        folders: The data folders of each table, by date partition.
        notes: Metadata that jobs persist for later loads.
    """

    number: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    finished: dict[str, int] = field(default_factory=dict)
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Written:
    """The result of a single write to a table.

    Attributes:
        n_rows: The number of rows written.
        dates: The date partitions written.
        read: Reads the written rows back, optionally only for the given dates.
        apart: The side output, written in the same pass but not to the table; see ``Load.append``.
    """

    n_rows: int
    dates: set[str]
    read: Callable[..., DataFrame]
    apart: DataFrame | None


class Snapshot:
    """A view of the tables as of one commit, isolated from later loads."""

    def __init__(self, spark: SparkSession, root: Folder, receipt: LoadCommit) -> None:
        self.spark = spark
        self.root = root
        self.receipt = receipt

    def dates(self, table: Table) -> set[str]:
        """Return the date partitions of ``table``, formatted as ``yyyy-MM-dd``."""
        return set(self.receipt.folders.get(table.name, ()))

    def folders(self, table: Table, dates: Iterable[str] | None = None) -> list[str]:
        """Return the data folders of ``table``, optionally only for the given ``dates``."""
        folders_by_date = self.receipt.folders.get(table.name, {})
        selected_dates = folders_by_date if dates is None else dates
        return [
            folder
            for date in sorted(selected_dates)
            for folder in folders_by_date.get(date, ())
        ]

    def read(
        self,
        table: Table,
        dates: Iterable[str] | None = None,
        hours: Collection[int] | None = None,
    ) -> DataFrame:
        """Read ``table`` with its declared schema, pruning other dates before file listing.

        A ``by_hour`` table can also be filtered to specific ``hours``, given as
        ``clock.to_epoch_hours`` values.
        """
        return self.read_folders(table, self.folders(table, dates), hours)

    def read_folders(
        self, table: Table, folders: Iterable[str], hours: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given data ``folders`` of a table."""
        urls = [f"{self.root.pattern}/{folder}" for folder in folders]
        if not urls:
            null_columns = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in table.schema.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
        if hours is None:
            return self.spark.read.schema(table.ddl).parquet(*urls)
        df = self.spark.read.schema(f"{table.ddl}, hour_no int").parquet(*urls)
        hour_filter = f"hour_no IN ({', '.join(map(str, hours))})" if hours else "false"
        return df.filter(f"hour_no IS NULL OR {hour_filter}").drop("hour_no")


class Load(Snapshot):
    """An uncommitted load. It sees its own writes; ``before`` and other readers do not.

    The callbacks in ``afterwards`` run after the commit.
    """

    def __init__(self, spark: SparkSession, root: Folder, last: LoadCommit) -> None:
        inherited_state = map(dict, (last.finished, last.folders, last.notes))
        super().__init__(spark, root, LoadCommit(last.number + 1, {}, *inherited_state))
        self.before = Snapshot(spark, root, last)
        self.tables_written: dict[str, Table] = {}
        self.afterwards: list[Callable[[], object]] = []
        self._lock = threading.Lock()

    def append(self, table: Table, rows: DataFrame) -> Written:
        """Append ``rows`` to ``table``.

        For a date-partitioned table, rows with a non-null ``apart`` struct are excluded from the
        table. The result exposes those structs as a side output, so one pass yields two outputs.
        """
        return self.supersede(table, rows, ())

    def replace(
        self, table: Table, rows: DataFrame, dates: Iterable[str] | None = None
    ) -> Written:
        """Overwrite ``table``, or only the partitions for ``dates``, with ``rows``."""
        return self.supersede(table, rows, self.folders(table, dates))

    def supersede(
        self, table: Table, rows: DataFrame, folders: Iterable[str]
    ) -> Written:
        """Replace the given data ``folders`` of a table with ``rows``."""
        n_rows, new_folders = self._write(table, rows)
        side_output_df = None
        if "apart" in rows.columns:
            side_table = Table(table.name, {"apart": dict(rows.dtypes)["apart"]})
            side_folders = (
                [new_folders.pop(_NULL_DATE_PARTITION)]
                if _NULL_DATE_PARTITION in new_folders
                else []
            )
            side_output_df = self.read_folders(side_table, side_folders).select(
                "apart.*"
            )
        self._exchange(table, set(folders), new_folders)
        self.tally({table.name: n_rows})

        def read_written(dates: Iterable[str] = new_folders) -> DataFrame:
            return self.read_folders(
                table, (new_folders[date] for date in dates if date in new_folders)
            )

        return Written(n_rows, set(new_folders), read_written, side_output_df)

    def clear(self, table: Table, dates: Iterable[str] | None = None) -> None:
        """Truncate ``table``, or only the partitions for ``dates``."""
        self._exchange(table, set(self.folders(table, dates)), {})

    def _exchange(self, table: Table, removed: set[str], added: dict[str, str]) -> None:
        with self._lock:
            current = self.receipt.folders.get(table.name, {})
            updated = {
                date: [path for path in paths if path not in removed]
                for date, paths in current.items()
            }
            for date, folder in added.items():
                updated.setdefault(date, []).append(folder)
            self.receipt.folders[table.name] = {
                date: paths for date, paths in updated.items() if paths
            }
            self.tables_written[table.name] = table

    def tally(self, counts: dict[str, int]) -> None:
        """Add ``counts`` to the counters in the commit metadata."""
        with self._lock:
            totals = Counter(self.receipt.counts)
            totals.update(counts)
            self.receipt.counts = dict(totals)

    def _write(self, table: Table, rows: DataFrame) -> tuple[int, dict[str, str]]:
        folder = f"{table.name}/load-{self.receipt.number:06d}-{uuid.uuid4().hex[:8]}"
        columns = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.schema.items()
        ]
        partition_columns = ["date"] if table.dated_by else []
        is_table_row = "true"
        if "apart" in rows.columns:
            is_table_row = "apart IS NULL"
            columns.append("apart")
        if table.by_hour:
            columns.append(f"{clock.to_epoch_hours(table.dated_by)} AS hour_no")
        if table.dated_by:
            columns.append(
                f"IF({is_table_row}, {clock.to_date(table.dated_by)}, NULL) AS date"
            )
        rows = rows.selectExpr(*columns)
        if table.rebalance:
            rows = rows.hint("rebalance", *partition_columns)

        observation = Observation()
        rows = rows.observe(
            observation, *named_columns(n_rows=count_where(is_table_row))
        )
        write_partitioned(
            rows, f"{self.root.url}/{folder}", *partition_columns, options=table.options
        )
        if not table.dated_by:
            return observation.get["n_rows"], {_UNDATED_PARTITION: folder}
        return observation.get["n_rows"], {
            name.removeprefix("date="): f"{folder}/{name}"
            for name in self.root.names_in(folder)
            if name.startswith("date=")
        }


class Store:
    """A directory of tables on storage shared by all executors. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self._last_seen = 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        return Snapshot(self.spark, self.root, self.last_receipt())

    def read(self, table: Table, dates: Iterable[str] | None = None) -> DataFrame:
        """Read one table from the current snapshot."""
        return self.snapshot().read(table, dates)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Open a load and commit it if the block exits without an exception."""
        load = Load(self.spark, self.root, self.last_receipt())
        yield load
        self._finish(load)

    def load_once(
        self, job: str, load_fn: Callable[[Load], object], batch_id: int = 0
    ) -> bool:
        """Run ``load_fn`` in a load unless the job's batch is committed; return whether it ran."""
        load = Load(self.spark, self.root, self.last_receipt())
        if load.receipt.finished.get(job, -1) >= batch_id:
            log.info("batch %d of %s is already in %s", batch_id, job, self.root.url)
            return False
        load_fn(load)
        load.receipt.finished[job] = batch_id
        self._finish(load)
        return True

    def progress_folder(self, job: str) -> str:
        """Return the checkpoint location for a streaming job that writes to this store."""
        return f"{self.root.url}/_progress/{job}"

    def last_receipt(self) -> LoadCommit:
        """Return the latest commit, using exponential search to avoid listing all commits."""
        load_number, stride = self._last_seen, 1
        while stride:
            if self.root.exists(_commit_path(load_number + stride)):
                load_number += stride
                stride *= 2
            else:
                stride //= 2
        self._last_seen = load_number
        if not load_number:
            return LoadCommit()
        return LoadCommit(**json.loads(self.root.read_text(_commit_path(load_number))))

    def _finish(self, load: Load) -> None:
        commit = load.receipt
        self.root.create_text(_commit_path(commit.number), json.dumps(asdict(commit)))
        log.info("load %d into %s: %s", commit.number, self.root.url, commit.counts)
        for callback in load.afterwards:
            callback()


def _commit_path(load_number: int) -> str:
    return f"_receipts/{load_number:09d}.json"
