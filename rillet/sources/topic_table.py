"""A topic kept as a Parquet table, read as a stream by offsets.

``spark.readStream.format("topic_table")`` plans ranges of offsets, as a reader of a
broker does: a micro-batch takes all records that the stream has not seen, and
each task reads its range once, in batches of one poll at most.
The offsets reached are in the stream's checkpoint, so a stopped stream goes on
where it was. Every machine must be able to open the table's path through PyArrow.

Options: ``path``; ``offset`` (column of the offsets, unique whole numbers);
``max.poll.records``; ``tasks`` (at most so many tasks a micro-batch, by default two
for each core: neighbouring ranges read the same row groups, and each task writes files of its own);
``startingOffset`` and ``endingOffset`` (first offset to read, first not to read).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

POLL_RECORDS = 5000
TASKS = 256
TASKS_PER_CORE = 2


class _Range(InputPartition):
    def __init__(self, start: int, end: int) -> None:
        self.start, self.end = start, end


class TopicReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema: StructType) -> None:
        self.path, self.offset = options["path"], options["offset"]
        self.poll, self.tasks = int(options.get("max.poll.records", POLL_RECORDS)), int(options.get("tasks", TASKS))
        self.start, self.end = options.get("startingOffset"), options.get("endingOffset")
        self.columns = schema.names

    def initialOffset(self) -> dict:
        return {"next": int(self.start) if self.start is not None else self._bound("min", 0)}

    def latestOffset(self) -> dict:
        top = self._bound("max", -1) + 1
        return {"next": top if self.end is None else min(top, int(self.end))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Ranges of whole polls, evenly over at most ``tasks`` tasks."""
        first, stop = start["next"], end["next"]
        polls = -(-max(stop - first, 0) // self.poll)
        width = self.poll * max(1, -(-polls // self.tasks))
        return [_Range(at, min(at + width, stop)) for at in range(first, stop, width)]

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        offset = ds.field(self.offset)
        found = ds.dataset(self.path).to_batches(
            columns=self.columns, filter=(offset >= partition.start) & (offset < partition.end),
            batch_size=self.poll, batch_readahead=1, fragment_readahead=1)
        yield from (batch for batch in found if batch.num_rows)

    def _bound(self, end: str, default: int) -> int:
        """The lowest or highest offset, from the statistics that Parquet files keep."""
        ends = []
        for fragment in ds.dataset(self.path).get_fragments():
            for group in fragment.row_groups:
                if self.offset in (group.statistics or {}):
                    ends.append(group.statistics[self.offset][end])
                elif group.num_rows:
                    ends.append(getattr(pc, end)(fragment.subset(row_group_ids=[group.id]).to_table([self.offset])[0]).as_py())
        return (min if end == "min" else max)(ends, default=default)


class TopicTable(DataSource):
    @classmethod
    def name(cls) -> str:
        return "topic_table"

    def schema(self) -> str:
        raise ValueError("topic_table needs a declared schema")

    def streamReader(self, schema: StructType) -> TopicReader:
        return TopicReader(self.options, schema)


def read_topic_table(spark: SparkSession, path: str, offset: str, schema: StructType, **options) -> DataFrame:
    """The topic as a stream of its records, with the options above."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Spark plans the reads in a process without this package
    spark.dataSource.register(TopicTable)
    options.setdefault("tasks", TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return (spark.readStream.format("topic_table").schema(schema).options(path=path, offset=offset, **options).load())
