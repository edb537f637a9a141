"""Token ids of a corpus in ORC files that are read in parallel and by document.

Documents lie in ascending order of their id. ORC stores the ids in stripes
with run-length encoded integers, keeps the range of doc_id for each stripe and
each few thousand rows, and a Bloom filter, so a reader that asks for some
documents skips what cannot hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.llm.batches import stored, texts
from supplyscope.llm.encoding import worker_encoder

_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
#: Bits of monotonically_increasing_id that number the rows of one partition.
_ROW_BITS = 33


def _encode(content, end_id: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(content.value), end_id.to_bytes(4, "little")
        for batch in batches:
            found = [ids + end for ids in encoder.encode(texts(batch.column("text")))]
            places = np.cumsum([0, *(len(x) // 4 for x in found)])
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), ids)], names=["doc_id", "ids"]
            )

    return scan


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode all texts, end each with `end_id`, and write them to `path` by ascending doc_id.

    `documents` has columns doc_id and text; others are ignored. `tokenizer` is
    the content of a tokenizer file. Null texts count as empty. Rows with a
    null doc_id come first; rows with equal doc_id are all kept.
    """
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(_encode(content, end_id), "doc_id long, ids array<int>")
    encoded.withColumn("place", F.monotonically_increasing_id()).write.options(**_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored documents (doc_id, ids, place), or only those asked for.

    `place` grows with the order in which documents were written.
    """
    found = spark.read.schema("doc_id long, ids array<int>, place long").orc(path)
    return found if doc_ids is None else found.where(F.col("doc_id").isin(doc_ids))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        places, data = np.asarray(ids.offsets), memoryview(np.asarray(ids.values)).cast("B")
        crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("place"), pa.array(np.diff(places).astype(np.int64)), pa.array(crc, pa.int64())],
            names=["doc_id", "place", "n_tokens", "ids_crc32"],
        )


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """What lies in token files: doc_id, start, n_tokens and ids_crc32 of each document.

    `start` counts the ids of all documents before it; the checksum is over
    little-endian unsigned 32-bit integers.
    """
    found = read_token_files(spark, path).mapInArrow(_digests, "doc_id long, place long, n_tokens long, ids_crc32 long")
    found = stored(found.withColumn("part", F.shiftright("place", _ROW_BITS)), "token-digests")
    so_far = (Window.unboundedPreceding, -1)
    totals = found.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    begins = totals.select("part", F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(*so_far)), F.lit(0)).alias("begin"))
    within = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("part").orderBy("place").rowsBetween(*so_far)), F.lit(0))
    numbered = found.withColumn("within", within).join(begins, "part")
    return numbered.select("doc_id", (F.col("begin") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
