"""A streaming source over the files of a topic that counts records, not files.

Spark's own file source can only limit how many files a micro-batch takes. Here an
offset is a place (file, row), and each micro-batch ends at most a given number of
records after the one before.

Files are numbered in the order in which the stream finds them, and that list is
kept in a folder of the stream, next to the end of the newest micro-batch. After a
restart the first micro-batch ends there again: Spark either repeats the batch it had
not finished, or finds nothing new and goes on with the next trigger.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from reelstream import schemas
from reelstream.functions.shipping import ship_by_value

ship_by_value(__name__)

FORMAT = "topic_records"
COLUMNS = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                     ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


class Rows(InputPartition):
    """Rows ``first`` to ``last`` - 1 of one file."""

    def __init__(self, path: str, first: int, last: int):
        self.path, self.first, self.last = path, first, last


class RecordReader(DataSourceStreamReader):
    def __init__(self, path: str, progress: str, limit: int):
        self.path, self.progress, self.limit = path, progress, limit
        self.files: list[str] | None = None
        self.end: dict | None = None

    # Spark sends the reader to executors, where only ``read`` runs.
    def __getstate__(self) -> dict:
        return {"path": self.path, "progress": self.progress, "limit": self.limit, "files": None, "end": None}

    def initialOffset(self) -> dict:
        return {"file": 0, "row": 0}

    def _remembered(self) -> None:
        """The numbered files and the newest end, as an earlier run left them."""
        fs, folder = pafs.FileSystem.from_uri(self.progress)
        fs.create_dir(folder, recursive=True)
        names = sorted(f.base_name for f in fs.get_file_info(pafs.FileSelector(folder)) if f.base_name.endswith(".json"))
        entries = {n: json.loads(fs.open_input_stream(f"{folder}/{n}").readall()) for n in names}
        self.end = entries.pop("end.json", None)
        self.files = [path for n in names if n in entries for path in entries[n]]

    def _remember(self, name: str, content) -> None:
        """Write under another name first, so that a stopped run leaves no half file."""
        fs, folder = pafs.FileSystem.from_uri(self.progress)
        with fs.open_output_stream(f"{folder}/{name}.part") as out:
            out.write(json.dumps(content).encode())
        fs.move(f"{folder}/{name}.part", f"{folder}/{name}")

    def _find_files(self) -> None:
        fs, path = pafs.FileSystem.from_uri(self.path)
        info = fs.get_file_info(path)
        found = [info] if info.type == pafs.FileType.File else fs.get_file_info(pafs.FileSelector(path, allow_not_found=True))
        known = set(self.files)
        new = sorted((f.mtime_ns or 0, f.path) for f in found
                     if f.type == pafs.FileType.File and f.base_name[0] not in "._" and f.path not in known)
        if new:
            self._remember(f"{len(self.files):012d}.json", [path for _, path in new])
            self.files += [path for _, path in new]

    def _rows(self, number: int) -> int:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        return pq.read_metadata(self.files[number], filesystem=fs).num_rows

    def latestOffset(self) -> dict:
        if self.files is None:
            self._remembered()
            if self.end is not None:
                return self.end
        self._find_files()
        at, left = dict(self.end or self.initialOffset()), self.limit
        while left and at["file"] < len(self.files):
            rows = self._rows(at["file"])
            taken = min(left, rows - at["row"])
            left -= taken
            at["row"] += taken
            if at["row"] == rows:
                at = {"file": at["file"] + 1, "row": 0}
        if at != self.end:
            self._remember("end.json", at)
            self.end = at
        return at

    def partitions(self, start: dict, end: dict) -> Sequence[Rows]:
        if self.files is None:
            self._remembered()
        parts = []
        for number in range(start["file"], end["file"] + (end["row"] > 0)):
            first = start["row"] if number == start["file"] else 0
            last = end["row"] if number == end["file"] else self._rows(number)
            if first < last:
                parts.append(Rows(self.files[number], first, last))
        return parts

    def read(self, partition: Rows) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        with pq.ParquetFile(fs.open_input_file(partition.path)) as file:
            start = 0
            for group in range(file.num_row_groups):
                rows = file.metadata.row_group(group).num_rows
                first, last = max(partition.first - start, 0), min(partition.last - start, rows)
                if first < last:
                    part = file.read_row_group(group, columns=COLUMNS.names).select(COLUMNS.names).slice(first, last - first)
                    yield from part.cast(COLUMNS).combine_chunks().to_batches()
                start += rows


class TopicRecords(DataSource):
    """Options: ``path`` of the topic, ``progress`` folder of this stream alone, ``limit`` in records."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return schemas.TOPIC

    def streamReader(self, schema: StructType) -> RecordReader:
        return RecordReader(self.options["path"], self.options["progress"], int(self.options["limit"]))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(TopicRecords)
