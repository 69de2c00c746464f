"""The station service as a Spark data source, readable at once or as a stream.

    register(spark)
    spark.read.format("stations").load("/data/answers")
    spark.readStream.format("stations").load("/data/answers")

The folder is the log of the service's answers: Parquet files with the landing
schema, whose paths sort in the order in which the answers arrived. Files are
only ever added, behind all others. A stream's offset is the last file that it
delivered, so a stream that starts again on its checkpoint goes on after the last
answer. Every answer is delivered as it arrived, failed requests included.
"""

from __future__ import annotations

import dataclasses
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

ANSWER_SCHEMA = "fetch_id bigint, requested_id string, fetched_at timestamp, landed_at timestamp, http_status int, body string, error string"
ARROW_SCHEMA = pa.schema([
    ("fetch_id", pa.int64()), ("requested_id", pa.string()), ("fetched_at", pa.timestamp("us", "UTC")), ("landed_at", pa.timestamp("us", "UTC")),
    ("http_status", pa.int32()), ("body", pa.string()), ("error", pa.string()),
])


@dataclasses.dataclass
class RowGroup(InputPartition):
    """The part of a file that one task reads."""

    path: str
    number: int


class AnswerLog:
    """The files of a log and the answers in them."""

    def __init__(self, folder: str):
        self.folder = folder

    def _system(self) -> tuple[pyarrow.fs.FileSystem, str]:
        return pyarrow.fs.FileSystem.from_uri(self.folder) if ":" in self.folder else (pyarrow.fs.LocalFileSystem(), self.folder)

    def files(self) -> list[str]:
        system, root = self._system()
        found = system.get_file_info(pyarrow.fs.FileSelector(root, recursive=True, allow_not_found=True))
        inside = [(f.path, f.path[len(root) :].split("/")) for f in found if f.is_file and f.path.endswith(".parquet")]
        # Files that a writer has not finished lie in folders that start with an underscore or a dot.
        return sorted(path for path, names in inside if not any(name[:1] in ("_", ".") for name in names))

    def row_groups(self, files: list[str]) -> list[RowGroup]:
        system, _ = self._system()
        return [RowGroup(path, n) for path in files for n in range(pq.read_metadata(path, filesystem=system).num_row_groups)]

    def answers(self, part: RowGroup) -> Iterator[pa.RecordBatch]:
        system, _ = self._system()
        with pq.ParquetFile(system.open_input_file(part.path)) as file:
            for batch in file.iter_batches(1000, row_groups=[part.number], columns=ARROW_SCHEMA.names):
                yield from pa.Table.from_batches([batch]).select(ARROW_SCHEMA.names).cast(ARROW_SCHEMA).to_batches()


class AnswerReader(DataSourceReader):
    def __init__(self, log: AnswerLog):
        self.log = log

    def partitions(self) -> list[InputPartition]:
        return self.log.row_groups(self.log.files())

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.log.answers(partition) if isinstance(partition, RowGroup) else iter(())


class AnswerStreamReader(DataSourceStreamReader):
    """Offsets are ``{"after": path}``, the last file that was delivered."""

    def __init__(self, log: AnswerLog):
        self.log = log

    def initialOffset(self) -> dict:
        return {"after": ""}

    def latestOffset(self) -> dict:
        return {"after": max(self.log.files(), default="")}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.log.row_groups([path for path in self.log.files() if start["after"] < path <= end["after"]])

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.log.answers(partition)


class StationSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "stations"

    def schema(self) -> str:
        return ANSWER_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return AnswerReader(AnswerLog(self.options["path"]))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return AnswerStreamReader(AnswerLog(self.options["path"]))


def register(spark: SparkSession) -> None:
    """Make the format ``stations`` known to a session."""
    # Ship this module's code with the source, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(StationSource)
