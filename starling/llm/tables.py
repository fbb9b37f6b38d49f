"""Reading the corpus tables and cutting long plans at stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.session import new_run_dir
from starling.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents", *columns)


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, read only the columns they
    need, and do not repeat the work above. The files stay until the folder is cleared.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _giving_back(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
                 ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, and afterwards the memory that it freed goes back to the system: Python workers live
    on between tasks, and would else keep the most that any of them took."""
    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return finished


def annotate(docs: DataFrame, text_col: str, carry: Sequence[str], fields: str,
             compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add columns worked out from whole texts, one output row for each input row.

    ``compute`` gets the texts of a batch and returns one array for each of ``fields`` (a DDL
    list). The result has those and ``row``, a struct of the ``carry`` columns, so no name of an
    input column can clash with a new one. Texts are not moved between tasks.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row")
    carried = carry.index(text_col) if text_col in carry else None  # then the text is sent to Python once
    source = docs.select(kept) if carried is not None else docs.select(kept, F.col(f"`{text_col}`").alias("text"))
    schema = T.StructType([source.schema["row"], *T.StructType.fromDDL(fields).fields])

    def texts(batch: pa.RecordBatch) -> pa.Array:
        return batch.column(1) if carried is None else batch.column(0).field(carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, texts(batch)):
                yield pa.RecordBatch.from_arrays([part.column(0), *compute(texts(part))], schema.names)

    return source.mapInArrow(_giving_back(run), schema)


def summarise(docs: DataFrame, text_col: str, fields: str, compute: Callable[[pa.Array], pa.RecordBatch]) -> DataFrame:
    """Rows that ``compute`` makes of a few megabytes of texts at a time, to be added up further."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, batch.column(0), 32 << 20):
                yield compute(part.column(0))

    return docs.select(text_col).mapInArrow(_giving_back(run), fields)


def _parts(batch: pa.RecordBatch, texts: pa.Array, text_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``text_bytes`` of text each, to bound what a step holds."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + text_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def map_groups(rows: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> DataFrame:
    """Apply ``compute`` to the rows of each value of the long column ``work``, in no set order.

    Unlike a grouped Pandas function this has next to no cost for a group, so that very many small
    groups are cheap. One group at a time is held in memory: callers bound its size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the start of a group that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            work = batch.column("work").to_numpy()
            cuts = [0, *(np.flatnonzero(work[1:] != work[:-1]) + 1).tolist(), len(work)]
            if held and held[0].column("work")[0].as_py() != work[0]:
                yield from _computed(held, compute)
                held = []
            for begin, end in zip(cuts[:-1], cuts[1:]):
                held.append(batch.slice(begin, end - begin))
                if end < len(work):
                    yield from _computed(held, compute)
                    held = []
        if held:
            yield from _computed(held, compute)

    return rows.repartition("work").sortWithinPartitions("work").mapInArrow(_giving_back(run), fields)


def _computed(parts: list[pa.RecordBatch], compute: Callable[[pa.RecordBatch], pa.RecordBatch | None]
              ) -> Iterator[pa.RecordBatch]:
    out = compute(parts[0] if len(parts) == 1 else pa.concat_batches(parts))
    if out is not None and out.num_rows:
        yield out
