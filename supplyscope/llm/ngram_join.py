"""Set-similarity join of documents on word n-grams, by T-occurrence search.

Two documents are similar when their sets of n-grams overlap in at least T
elements, where T follows from the sizes. Each n-gram has an inverted list of
the documents that hold it. DivideSkip treats lists by length: a document's
short lists are merged, and only documents met there are looked up in its long
lists by binary search. Here Spark sorts and merges the short lists of all
documents at once, and tasks probe the rest of the candidates' sorted sets.

A pair that overlaps in T elements meets at least MEETINGS times in the first
|A| - T + MEETINGS short lists, so no link is lost. Documents with equal sets
form one class. Within a list, each class is first compared with one centre
only; what this links needs no further comparison, so a large group of near
copies costs a few rows each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.batches import small_batches, small_enough, stored, text_bytes
from supplyscope.llm.components import connected_components
from supplyscope.llm.fingerprints import lower_ascii, mix, shingle_hashes, word_hashes

#: Buckets in which n-grams are counted to tell long lists from short ones.
BUCKETS = 1 << 18
#: Short lists in which a pair must meet, unless the sets are smaller.
MEETINGS = 3


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text's words form one shingle."""
    data, places = text_bytes(column)
    words, begins = word_hashes(lower_ascii(data), places)
    shingles = shingle_hashes(words, width)
    for a, b in zip(begins[:-1], begins[1:], strict=True):
        if b - a >= width:
            yield np.unique(shingles[a : b - width + 1])
        else:
            yield shingle_hashes(words[a:b], int(b - a)) if b > a else words[:0]


def _key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _profiles(width: int):
    """Rows for documents (their set's key and size) and rows for often used buckets."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            keys, sizes = [], []
            for shingles in _sets(batch.column("text"), width):
                keys.append(_key(shingles))
                sizes.append(len(shingles))
                np.add.at(counts, (shingles % np.uint64(BUCKETS)).astype(np.int64), 1)
            none = pa.nulls(len(keys), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()), none, none],
                names=["doc_id", "text_key", "key", "size", "bucket", "uses"],
            )
        usual = counts.mean()
        often = np.flatnonzero(counts > usual + 6 * np.sqrt(usual) + 4)
        n = len(often)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.array(often), pa.array(counts[often])],
            names=["doc_id", "text_key", "key", "size", "bucket", "uses"],
        )

    return scan


def _short_lists(uses, width: int, percent: int):
    """Postings of each set in its shortest lists: as many as a similar set can avoid, and MEETINGS."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = uses.value
        seen = set()
        for batch in small_batches(batches):
            out, keys, sizes = [], [], []
            for shingles in _sets(batch.column("text"), width):
                size = len(shingles)
                # Below this size only equal sets are similar enough.
                if size * (100 - percent) < percent and (size + 1) * percent > size * 100:
                    continue
                key = _key(shingles)
                if key in seen:
                    continue
                seen.add(key)
                least = -(-size * percent // 100)
                first = size - least + min(MEETINGS, least)
                order = np.lexsort((mix(shingles), frequency[(shingles % np.uint64(BUCKETS)).astype(np.int64)]))
                out.append(shingles[order[:first]].view(np.int64))
                keys.append(key)
                sizes.append(size)
            if len(seen) > 200_000:
                seen.clear()
            if out:
                each = pa.array(np.repeat(np.arange(len(out)), [len(x) for x in out]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(out)),
                        pa.array(keys, pa.int64()).take(each),
                        pa.array(sizes, pa.int32()).take(each),
                        pa.array(np.concatenate([np.arange(len(x), dtype=np.int32) for x in out])),
                    ],
                    names=["shingle", "key", "size", "position"],
                )

    return scan


def _role_sets(width: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s.tobytes() for s in _sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("centre"), pa.array(sets, pa.binary())], names=["key", "centre", "shingles"])

    return scan


def _probe(percent: int):
    """Keep pairs whose sets overlap enough: look up one set in the other by binary search."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                x, y = (x, y) if len(x) <= len(y) else (y, x)
                place = np.searchsorted(y, x)
                both = int(np.count_nonzero(y[np.minimum(place, len(y) - 1)] == x))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return scan


def _links(pairs: DataFrame, members: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys that are similar enough, from the texts of one document each."""
    roles = pairs.select(F.col("a").alias("key"), F.col("b").alias("centre"))
    roles = roles.unionByName(pairs.select(F.col("b").alias("key"), F.col("b").alias("centre")).distinct())
    roles = small_enough(stored(roles.join(members, "key"), "roles"))
    texts = documents.join(roles, ["doc_id", "text_key"]).select("key", "centre", "text")
    sets = stored(texts.mapInArrow(_role_sets(width), "key long, centre long, shingles binary"), "sets")
    own = sets.where("key != centre").select(F.col("key").alias("a"), F.col("centre").alias("b"), F.col("shingles").alias("one"))
    centres = sets.where("key = centre").select(F.col("key").alias("b"), F.col("shingles").alias("other"))
    return own.join(centres, "b").select("a", "b", "one", "other").mapInArrow(_probe(percent), "a long, b long")


def _pairs(lists: DataFrame, x: str, y: str, percent: int) -> DataFrame:
    """Pairs of keys (a, b) that meet often enough in short lists, with the number of meetings.

    `x` and `y` are structs (key, size, position) of two members of a list.
    From the k-th meeting on, a pair can overlap in at most T - k + 1 fewer elements.
    """
    size, place = [F.col(f"{s}.size") for s in (x, y)], [F.col(f"{s}.size") - F.col(f"{s}.position") for s in (x, y)]
    needed = F.ceil(percent * (size[0] + size[1]) / F.lit(100 + percent))
    meetings = F.least(F.lit(MEETINGS), *(F.ceil(n * percent / 100) for n in size))
    met = lists.where(F.least(*place) > needed - meetings)
    met = met.groupBy(F.col(f"{x}.key").alias("a"), F.col(f"{y}.key").alias("b")).agg(F.count("*").alias("met"), F.min(meetings).alias("needed"))
    return met.where("met >= needed").select("a", "b", "met")


def similar_groups(documents: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` / 100.

    `documents` has columns doc_id and text; others are ignored. Texts are
    lower-cased (A-Z) and compared by their sets of `width`-word shingles; a
    text with fewer words has all of them as its one shingle, one without words
    is linked with nothing. Returns for each row doc_id, n_shingles (size of
    its set), component_id (the smallest doc_id reachable over links) and
    text_key (xxhash64 of text), which tells texts under one doc_id apart.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    spark = documents.sparkSession
    profile = stored(documents.mapInArrow(_profiles(width), "doc_id long, text_key long, key long, size int, bucket long, uses long"), "profiles")
    uses = np.zeros(BUCKETS, np.int64)
    often = profile.where("bucket is not null").groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()  # at most BUCKETS rows
    uses[often.column("bucket").to_numpy()] = often.column("uses").to_numpy()
    profile = profile.where("bucket is null").select("doc_id", "text_key", "key", "size")
    members = profile.groupBy("key").agg(F.min_by("doc_id", "text_key").alias("doc_id"), F.min("text_key").alias("text_key"))

    shared = spark.sparkContext.broadcast(uses)
    postings = documents.select("text").mapInArrow(_short_lists(shared, width, percent), "shingle long, key long, size int, position int")
    postings = stored(postings, "postings")
    several = postings.groupBy("shingle").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most")
    # Stored, so that Spark can split a frequent shingle in the join.
    several = stored(several.select("shingle"), "shared-shingles")
    postings = stored(postings.join(several, "shingle", "left_semi"), "shared-postings")
    postings = postings.select("shingle", F.struct("key", "size", "position").alias("own"))

    place = F.struct(F.col("own.position") / F.col("own.size"), "own")
    centres = postings.groupBy("shingle").agg(F.min(place)["own"].alias("centre"))
    pairs = _pairs(postings.join(centres, "shingle").where("own.key != centre.key"), "own", "centre", percent)
    pairs = pairs.groupBy("a").agg(F.max_by("b", F.struct("met", "b")).alias("b"))
    links = stored(_links(stored(pairs, "first-pairs"), members, documents, width, percent), "first-links")
    labels = stored(connected_components(links), "first-components")

    named = postings.join(labels.withColumnRenamed("node", "key"), F.col("own.key") == F.col("key"), "left")
    named = named.select("shingle", "own", F.coalesce("component", "own.key").alias("component"))
    mixed = named.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("shingle")
    mixed = stored(named.join(mixed, "shingle", "left_semi"), "mixed-lists")
    apart = mixed.alias("m").join(mixed.alias("o"), "shingle").where("m.component < o.component")
    pairs = _pairs(apart.select(F.col("m.own").alias("x"), F.col("o.own").alias("y")), "x", "y", percent)
    more = stored(_links(stored(pairs, "more-pairs"), members, documents, width, percent), "more-links")
    labels = connected_components(links.unionByName(more))

    classes = profile.where("size > 0").join(labels.withColumnRenamed("node", "key"), "key", "left")
    classes = classes.select("doc_id", "text_key", "size", F.coalesce("component", "key").alias("component"))
    least = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    size = F.col("size").cast("long").alias("n_shingles")
    grouped = classes.join(least, "component").select("doc_id", size, "component_id", "text_key")
    return grouped.unionByName(profile.where("size = 0").select("doc_id", size, F.col("doc_id").alias("component_id"), "text_key"))
