"""A folder of versioned Parquet tables with an append-only commit log.

Plain Parquet has no transactions, and Spark refuses to overwrite a table
while reading it. Each write therefore goes to a fresh snapshot folder; only
when the write has fully succeeded is a commit record appended to the
table's log. Readers resolve the newest committed snapshot, so they see
either the old complete table or the new complete one, never a half-written
folder. A write that stops part-way leaves an uncommitted folder that no
reader ever opens.

Every table operation is idempotent on equal inputs (replace and keyed
upsert), so a job that stops anywhere can simply be run
again. The commit record also carries the job's run id, which lets a
restarted run skip steps that already committed.

Of a large partitioned table, ``overwrite_partitions`` replaces only the
partitions that change, in place, by Spark's dynamic partition overwrite. Each
partition switches when the write ends, one after the other, so a reader may for
a moment see new and old partitions side by side, or miss one.

Assumes a single writer per table at a time, as a scheduled daily job is.
"""

from __future__ import annotations

import contextlib
import dataclasses
import datetime as _dt
import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.operators.keys import require_unique_keys, upsert_by_key
from airshed.operators.layout import cluster_by
from airshed.session import scratch_root

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("partition_by", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.StringType()),
        T.StructField("schema_json", T.StringType()),
    ]
)

# Spark lists the folders of a partitioned table with up to this many tasks; by
# default nearly each folder gets a task of its own.
LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MAX_LISTING_TASKS = 64


@contextlib.contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this block, tables of thousands of partitions are listed with at most ``MAX_LISTING_TASKS`` tasks."""
    before = spark.conf.get(LISTING_TASKS_KEY)
    spark.conf.set(LISTING_TASKS_KEY, str(min(int(before), MAX_LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS_KEY, before)


@dataclasses.dataclass(frozen=True)
class Commit:
    table: str
    seq: int
    snapshot: str
    run_id: str
    partition_by: tuple[str, ...]
    schema_json: str


class Warehouse:
    """Versioned tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, Commit] = self._load_log()

    # -- commit log -------------------------------------------------------
    def _load_log(self) -> dict[str, Commit]:
        try:
            log = (
                self.spark.read.schema(LOG_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.root}/_log")
            )
            latest = log.groupBy("table").agg(F.max(F.struct("seq", "snapshot", "run_id", "partition_by", "schema_json")).alias("c"))
            rows = latest.collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}  # a new warehouse
        return {
            r["table"]: Commit(
                r["table"],
                r["c"]["seq"],
                r["c"]["snapshot"],
                r["c"]["run_id"],
                tuple(r["c"]["partition_by"] or ()),
                r["c"]["schema_json"],
            )
            for r in rows
        }

    def current(self, table: str) -> Commit | None:
        return self._current.get(table)

    def exists(self, table: str) -> bool:
        return table in self._current

    def tables(self) -> list[str]:
        return sorted(self._current)

    def read(self, table: str) -> DataFrame:
        commit = self._current.get(table)
        if commit is None:
            raise KeyError(f"table {table!r} has no committed snapshot under {self.root}")
        # The stored schema keeps partition column types and the column order.
        schema = T.StructType.fromJson(json.loads(commit.schema_json))
        with few_listing_tasks(self.spark):
            return self.spark.read.schema(schema).parquet(self._folder(commit)).select(*schema.fieldNames())

    def _folder(self, commit: Commit) -> str:
        return f"{self.root}/{commit.table}/{commit.snapshot}"

    def select_sql(self, table: str) -> str:
        """SQL for the rows of ``read(table)``, for views that outlive the session."""
        commit = self._current[table]
        fields = T.StructType.fromJson(json.loads(commit.schema_json)).fields
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        return f"SELECT {columns} FROM parquet.`{self._folder(commit)}`"

    # -- writes -----------------------------------------------------------
    def replace(
        self,
        table: str,
        df: DataFrame,
        run_id: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Commit:
        """Write ``df`` as the table's new snapshot and commit it.

        Rows are clustered by the partition columns (one writer task per
        partition value) and sorted within files by ``sort_by``, which keeps
        Parquet statistics tight for filters on those columns.
        """
        seq = self._next_seq(table)
        commit = Commit(table, seq, f"v{seq:06d}-{uuid.uuid4().hex[:12]}", run_id, tuple(partition_by), df.schema.json())
        _arranged(df, partition_by, sort_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(self._folder(commit))
        return self._commit(commit)

    def overwrite_partitions(self, table: str, df: DataFrame, run_id: str, sort_by: Sequence[str] = ()) -> Commit:
        """Replace the partitions that ``df`` has rows of, in place; all others stay as they are.

        ``df`` must not read the table itself. A write that stops part-way can
        leave some partitions replaced or missing, so ``df`` should come from a
        committed table and the write be repeated.
        """
        current = self._current[table]
        rows = _arranged(df.select(*T.StructType.fromJson(json.loads(current.schema_json)).fieldNames()), current.partition_by, sort_by)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*current.partition_by).parquet(self._folder(current))
        return self._commit(dataclasses.replace(current, seq=self._next_seq(table), run_id=run_id))

    def _next_seq(self, table: str) -> int:
        current = self._current.get(table)
        return current.seq + 1 if current else 1

    def _commit(self, commit: Commit) -> Commit:
        record = dataclasses.asdict(commit) | {"committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat()}
        row = self.spark.createDataFrame([tuple(record[name] for name in LOG_SCHEMA.fieldNames())], LOG_SCHEMA)
        row.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_log/{commit.table}/{commit.seq:06d}-{uuid.uuid4().hex[:12]}")
        self._current[commit.table] = commit
        return commit

    def upsert(
        self,
        table: str,
        source: DataFrame,
        keys: Sequence[str],
        run_id: str,
        check_unique: bool = True,
        initial: DataFrame | None = None,
    ) -> Commit:
        """Keyed upsert of ``source`` into the table.

        Without a committed table the target is ``initial`` (rows stored by an
        earlier system), or nothing, in which case the table is created from
        ``source``. A repeated non-NULL key in ``source`` raises before
        anything is written.
        """
        # The checks and the merge each read the source; derive it once.
        scratch_root(self.spark)
        source = source.checkpoint()
        if check_unique:
            require_unique_keys(source, keys, f"source of {table}")
        target = self.read(table) if self.exists(table) else initial
        if target is None:
            return self.replace(table, source, run_id)
        merged = upsert_by_key(target.select(*source.columns), source, keys)
        return self.replace(table, merged, run_id)

    def read_or(self, table: str, initial: DataFrame) -> DataFrame:
        """The committed table, or ``initial`` when none is committed yet."""
        return self.read(table) if self.exists(table) else initial

    def done_in_run(self, table: str, run_id: str) -> bool:
        commit = self._current.get(table)
        return commit is not None and commit.run_id == run_id


def _arranged(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
    """One writer task per partition value, which keeps one file per partition, sorted by ``sort_by``."""
    rows = cluster_by(df, *partition_by) if partition_by else df
    return rows.sortWithinPartitions(*partition_by, *sort_by) if sort_by else rows
