"""Warehouse tables on Parquet with atomic switch-over and restart safety.

Parquet has no in-place update, and overwriting a path that the same plan
reads destroys it.  So every write goes to a fresh directory
``<root>/<table>/<commit_id>``, and only after the Spark job has finished
(and the table's checks have passed) is one row added to the registry
``<root>/_registry``: one folder per commit, so that sessions which load the
same warehouse at the same time never write to one place.  Readers resolve a table
through the registry: its latest ``replace`` commit plus any later
``append`` commits, minus the partitions that a later
``replace_partitions`` commit rewrote or a ``drop_partitions`` commit removed.  A write that stopped part-way never reaches the
registry, so readers never see it and a restarted load simply writes again.

Each commit records a ``fingerprint`` of the inputs it was built from; a
load whose table already carries the current fingerprint skips it, which is
what makes a rerun change nothing.  Superseded versions stay on disk, unless a
job asks to delete those that it wrote itself.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTRY_TYPES = {"table_name": "string", "commit_id": "string", "action": "string", "path": "string",
                  "row_count": "bigint", "fingerprint": "string", "partition_by": "string", "partitions": "string"}
ACTIONS = ("replace", "append", "replace_partitions")
PARTITION_ACTIONS = ("replace_partitions", "drop_partitions")


class CheckFailed(RuntimeError):
    """A table failed a check before its commit; nothing was made visible."""


@dataclass(frozen=True)
class Commit:
    table_name: str
    commit_id: str
    action: str
    path: str
    row_count: int
    fingerprint: str
    partition_by: str
    partitions: str = ""


def data_files(rows: DataFrame) -> DataFrame:
    """``path, bytes, n`` of the files behind a scan; no column is read."""
    return rows.groupBy(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")).agg(
        F.count(F.lit(1)).alias("n"))


class Warehouse:
    """A folder of versioned Parquet tables and the registry that names them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[Commit] | None = None
        # Writes of different tables may run as concurrent Spark jobs; commits are serialized.
        self._lock = threading.RLock()
        self._written: set[str] = set()  # folders this object wrote, the only ones it may delete
        self._listeners: list[Callable[[str], None]] = []

    # ------------------------------------------------------------ registry
    @property
    def registry_path(self) -> str:
        return f"{self.root}/_registry"

    def commits(self) -> list[Commit]:
        """All commits in order; the registry is one small row per commit."""
        with self._lock:
            return self._load_commits()

    def _load_commits(self) -> list[Commit]:
        if self._commits is None:
            try:
                registry = self.spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
                rows = registry.parquet(self.registry_path).collect()
            except AnalysisException:
                rows = []
            commits = [Commit(**{**r.asDict(), "partitions": r.asDict().get("partitions") or ""}) for r in rows]
            self._commits = sorted(commits, key=lambda c: c.commit_id)
        return list(self._commits)

    def live_commits(self, name: str) -> list[Commit]:
        """The latest ``replace`` of ``name`` and the appends and partition rewrites after it."""
        mine = [c for c in self.commits() if c.table_name == name]
        last = max((i for i, c in enumerate(mine) if c.action == "replace"), default=None)
        return [] if last is None else mine[last:]

    def has(self, name: str) -> bool:
        return bool(self.live_commits(name))

    def fingerprint(self, name: str) -> str | None:
        live = self.live_commits(name)
        return live[0].fingerprint if live else None

    def row_count(self, name: str) -> int:
        live = self.live_commits(name)
        if any(c.action in PARTITION_ACTIONS for c in live):
            return self.read(name).count()
        return sum(c.row_count for c in live)

    def tables(self) -> list[str]:
        return sorted({c.table_name for c in self.commits() if self.has(c.table_name)})

    def paths(self, name: str) -> list[str]:
        return [c.path for c in self.live_commits(name)]

    # --------------------------------------------------------------- reads
    def read(self, name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, self.scans(name))

    def scans(self, name: str) -> list[DataFrame]:
        """The scans that together give the rows of ``name``; each still knows its files."""
        live = self.live_commits(name)
        if not live:
            raise KeyError(f"table {name} has no committed data in {self.root}")
        plain = [c.path for c in live if not c.partition_by and c.path]
        # Unpartitioned versions and appends are one scan over all their folders, however
        # many commits (micro-batches) there are.  Of partitioned ones, those that no later
        # commit rewrote in part share a scan as well.
        frames = [self.spark.read.parquet(*plain)] if plain else []
        whole: list[Commit] = []
        rewritten_later: set[str] = set()
        rewritten_by: dict[str, tuple[str, ...]] = {}
        for c in reversed(live):
            rewritten_by[c.commit_id] = tuple(sorted(rewritten_later))
            if c.action in PARTITION_ACTIONS and c.partitions:
                rewritten_later.update(c.partitions.split("\x1f"))
        for c in live:
            if not c.partition_by or not c.path:
                continue
            own = set(c.partitions.split("\x1f")) if c.partitions else None
            gone = rewritten_by[c.commit_id]
            if own is not None and own <= set(gone):
                continue  # every partition it wrote has been rewritten since
            if not gone or (own is not None and own.isdisjoint(gone)):
                whole.append(c)
                continue
            frame = self.spark.read.parquet(c.path)
            frames.append(frame.where(~F.col(c.partition_by).isin(list(gone))))
        if whole:
            partition = F.regexp_extract(F.col("_metadata.file_path"), f"/{whole[0].partition_by}=([^/]+)/", 1)
            if len(whole) == 1 or len({c.partition_by for c in whole}) > 1 or "," in whole[0].partition_by:
                frames += [self.spark.read.parquet(c.path) for c in whole]
            else:
                column = whole[0].partition_by
                kind = self.spark.read.parquet(whole[0].path).schema[column].dataType
                files = self.spark.read.option("recursiveFileLookup", "true").parquet(*[c.path for c in whole])
                frames.append(files.withColumn(column, F.url_decode(partition).cast(kind)))
        return frames

    def files(self, name: str) -> DataFrame:
        """``path, bytes, n`` of the data files that readers of ``name`` use: size, and how many rows they give."""
        return reduce(DataFrame.unionByName, map(data_files, self.scans(name)))

    def read_or(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        return self.read(name) if self.has(name) else default

    # -------------------------------------------------------------- writes
    def write(self, name: str, df: DataFrame, action: str = "replace", fingerprint: str = "",
              partition_by: Sequence[str] = (), sort_within: Sequence[str] = (),
              files: int | None = None, replaced: Sequence[str] = (),
              check: Callable[[DataFrame], int] | None = None) -> DataFrame:
        """Write ``df`` as a new version (or an append) of ``name`` and commit it.

        ``action`` is ``replace`` (a new version), ``append`` (rows added) or
        ``replace_partitions`` (``df`` holds the full new content of every
        partition it touches; other partitions stay as they are).  Partitions
        named in ``replaced`` are replaced too, even if ``df`` has no row for them.
        ``partition_by`` lays the table out in directories; ``sort_within``
        clusters rows inside each file; ``files`` sets the number of output
        tasks for a compacted layout.  ``check`` receives the written rows,
        returns their count, and raises :class:`CheckFailed` to abandon the
        write.  Returns the committed table read back.
        """
        if action not in ACTIONS:
            raise ValueError(action)
        if action != "replace" and not self.has(name):
            action = "replace"
        if action == "replace_partitions" and len(partition_by) != 1:
            raise ValueError("replace_partitions needs exactly one partition column")
        commit_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/{commit_id}"
        out = df
        if files is not None and partition_by:
            # Ranges, not a hash of the partition: a large partition gets several tasks.
            out = out.repartitionByRange(files, *partition_by, *sort_within)
        elif files is not None:
            out = out.repartition(files)
        elif partition_by:
            # Rows of a partition meet in few tasks, and adaptive execution splits those that grow too large.
            out = out.hint("rebalance", *partition_by)
        if sort_within:
            out = out.sortWithinPartitions(*partition_by, *sort_within)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.add(path)
        written = self.spark.read.schema(out.schema).parquet(path)
        count = check(written) if check is not None else written.count()
        if partition_by and not count:
            # Nothing in any partition leaves no file to read a schema from.
            if action != "replace":
                return self.drop_partitions(name, partition_by[0], replaced, fingerprint)
            path, partition_by = f"{path}-empty", ()
            df.limit(0).write.mode("errorifexists").parquet(path)
            self._written.add(path)
        partitions = ""
        if action == "replace_partitions":
            # One value per rewritten partition: bounded by the table's partition count.
            values = {str(r[0]) for r in written.select(partition_by[0]).distinct().collect()}
            partitions = "\x1f".join(sorted(values | set(replaced)))
        self._register(Commit(name, commit_id, action, path, count, fingerprint, ",".join(partition_by), partitions))
        return self.read(name)

    def drop_partitions(self, name: str, column: str, values, fingerprint: str = "") -> DataFrame:
        """Remove whole partitions of a partitioned table with one commit (no data is rewritten)."""
        values = sorted({str(v) for v in values})
        if not values:
            return self.read(name)
        commit_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        self._register(Commit(name, commit_id, "drop_partitions", "", 0, fingerprint, column, "\x1f".join(values)))
        return self.read(name)

    def _register(self, commit: Commit) -> None:
        with self._lock:
            row = self.spark.range(1, numPartitions=1).select(
                *[F.lit(getattr(commit, name)).cast(kind).alias(name) for name, kind in REGISTRY_TYPES.items()])
            row.write.parquet(f"{self.registry_path}/{commit.commit_id}")
            if self._commits is not None:
                self._commits.append(commit)
            for listener in self._listeners:
                listener(commit.table_name)

    def after_commit(self, listener: Callable[[str], None]) -> None:
        """Call ``listener`` with the table's name after each commit made through this object."""
        self._listeners.append(listener)

    # ----------------------------------------------------- stored versions
    def stored_paths(self, name: str) -> list[str]:
        """The folders of every version of ``name`` that is still stored, read or not."""
        mine = [c for c in self.commits() if c.table_name == name]
        deleted = {p for c in mine if c.action == "delete" for p in c.partitions.split("\x1f")}
        return [c.path for c in mine if c.path and c.path not in deleted]

    def delete_superseded(self, name: str) -> list[str]:
        """Delete the versions of ``name`` that this object wrote and no reader needs any more.

        Returns the superseded folders that are left because another run wrote
        them; deleting those is up to an operator.
        """
        live = set(self.paths(name))
        old = [p for p in self.stored_paths(name) if p not in live]
        mine = [p for p in old if p in self._written]
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path in mine:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
        if mine:
            commit_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
            self._register(Commit(name, commit_id, "delete", "", 0, "", "", "\x1f".join(mine)))
        return [p for p in old if p not in self._written]

    def size(self, name: str) -> tuple[int, int, int]:
        """(rows, data files, bytes) of the live version of ``name``."""
        files = self.files(name).agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")).first()
        return self.row_count(name), int(files["files"] or 0), int(files["bytes"] or 0)
