"""Text columns as byte arrays inside tasks, and stored tables between jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from supplyscope.workspace import shared_path

#: A table of at most this many rows may be sent to every executor.
BROADCAST_ROWS = 200_000
#: And with at most so many bytes in its columns of text.
BROADCAST_BYTES = 16 << 20
#: Text that is worked on at once, where hashes take several times its size.
PART_BYTES = 4 << 20


def texts(column: pa.Array) -> list[str]:
    return [x or "" for x in column.to_pylist()]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the place where each text begins.

    The second array has one more entry, the end. Null counts as empty.
    """
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    places = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), places


def blocks(places: np.ndarray, size: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Ranges of about `size` bytes that hold whole texts; parts of a longer text overlap."""
    start, end = int(places[0]), int(places[-1])
    while start < end:
        stop = min(start + size, end)
        whole = int(places[np.searchsorted(places, stop, "right") - 1])
        if whole > start:
            yield start, whole
            start = whole
        else:
            yield start, stop
            start = stop - overlap


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about PART_BYTES of text, or one row with a longer one."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the cluster's shared folder and read it back.

    Later jobs then start from files that outlive any executor. Columns lose
    their metadata: MLlib describes each entry of a vector there, and a fit
    would send that to every task.
    """
    return _stored_at(df, shared_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}"))


def release(spark: SparkSession) -> None:
    """Have Spark drop shuffle files and plans that nothing refers to any more.

    It does so when the driver's garbage is collected, which can be long after
    a search of many steps has filled its memory and the executors' disks.
    """
    spark._jvm.System.gc()


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like `stored` for tables that are deleted at the end of the block.

    What is needed afterwards must be stored before the block ends.
    """
    folder = shared_path(spark, "llm", f"short-lived-{uuid.uuid4().hex}")
    try:
        yield lambda df, name: _stored_at(df, f"{folder}/{name}-{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        release(spark)


def _stored_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    plain = StructType([StructField(f.name, f.dataType) for f in df.schema])
    return df.sparkSession.read.schema(plain).parquet(path)


def small_enough(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcasting when its rows and their texts are few enough; else Spark shuffles."""
    texts = [F.coalesce(F.sum(F.octet_length(c)), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    rows, size = df.agg(F.count("*"), sum(texts, F.lit(0))).first()
    return F.broadcast(df) if rows <= BROADCAST_ROWS and size <= BROADCAST_BYTES else df
