"""Removal of long passages that occur more than once in a corpus.

Prefix doubling ranks the strings that start at each position, sorts, and
compares ever longer strings until each is unique or long enough. One row for
each byte of a corpus would be too many, so positions are first thinned out by
content: of all windows of `length` bytes, those with the same smallest hashed
core share one anchor, and equal windows have equal anchors at equal offsets.
Spark then ranks strings around the anchors (equal strings share a
fingerprint). Anchors whose string is unique retire; where only some of an
anchor's windows can repeat, the strings grow as the span of windows shrinks,
from the core up to `length` bytes. The result is exact for every byte.

Passages of a number of words are found in the same way, with the hashes of a
text's words in place of its bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyscope.llm.batches import blocks, short_lived, small_batches, small_enough, stored, text_bytes
from supplyscope.llm.fingerprints import BLOCK, SubstringHashes, word_hashes

#: How many windows a string covers in each round after the first.
STEPS = (16, 1)
_WORD = re.compile(rb"[^ \t-\r]+")
_NODE = "doc long, text_key long, at long, low int, high int, core long, whole long"
_PART = "id long, done boolean, low int, high int, core long, whole long"


class Unit(NamedTuple):
    """What passages are sequences of."""

    name: str
    #: The units of all texts end to end, and the place where each text begins.
    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    kind: type
    #: Windows that one anchor can stand for.
    span: int


def _text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*text_bytes(column))


BYTES = Unit("bytes", text_bytes, np.uint8, 256)
WORDS = Unit("words", _text_words, np.uint64, 32)


def _long(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64)


def _anchors(data: np.ndarray, places: np.ndarray, length: int, span: int) -> tuple[np.ndarray, ...]:
    """Anchors of one block: place, smallest and largest offset of their windows, two hashes.

    `core` is the string that all windows of an anchor share, `whole` the one
    that holds all windows it stands for here.
    """
    hashes = SubstringHashes(data)
    core = hashes.windows(length - span + 1)
    windows = len(data) - length + 1
    # The low bits hold the place: the leftmost of equal cores wins.
    order = (core & ~np.uint64(0xFFFFFF)) | np.arange(len(core), dtype=np.uint64)
    tiles = np.append(order, np.full(-len(order) % span, ~np.uint64(0))).reshape(-1, span)
    before = np.minimum.accumulate(tiles, axis=1).ravel()
    after = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:windows], before[span - 1 : span - 1 + windows])
    turns = np.zeros(windows + 1, np.int64)
    long_enough = np.diff(places) >= length
    turns[places[:-1][long_enough]] += 1
    turns[places[1:][long_enough] - length + 1] -= 1
    inside = np.cumsum(turns[:-1]) > 0
    begins, ends = inside.copy(), inside.copy()
    same = least[1:] == least[:-1]
    begins[1:] &= ~(same & inside[:-1])
    ends[:-1] &= ~(same & inside[1:])
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    at = (least[first] & np.uint64(0xFFFFFF)).astype(np.int64)
    return at, at - last, at - first, core[at], hashes.of(first, last + length)


def _nodes(length: int, unit: Unit):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, places = unit.read(batch.column("text"))
            keys = [np.asarray(batch.column(k)) for k in ("doc", "text_key")]
            for start, stop in blocks(places, BLOCK, length - 1):
                if stop - start < length:
                    continue
                inner = np.unique(np.clip(places, start, stop)) - start
                at, low, high, core, whole = _anchors(data[start:stop], inner, length, unit.span)
                text = np.searchsorted(places, at + start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(k[text]) for k in keys),
                        pa.array(at + start - places[text]),
                        pa.array(low.astype(np.int32)),
                        pa.array(high.astype(np.int32)),
                        pa.array(_long(core)),
                        pa.array(_long(whole)),
                    ],
                    names=["doc", "text_key", "at", "low", "high", "core", "whole"],
                )

    return scan


def _contexts(length: int, unit: Unit):
    """The units around each anchor that is still open."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, places = unit.read(batch.column("text"))
            rows = []
            for i, nodes in enumerate(batch.column("nodes").to_pylist()):
                base = places[i]
                for n in nodes:
                    start, stop = base + n["at"] - n["high"], base + n["at"] - n["low"] + length
                    rows.append({**n, "context": data[start:stop].tobytes()})
            doc = np.repeat(np.arange(len(batch)), [len(x) for x in batch.column("nodes")])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(doc)),
                    batch.column("text_key").take(pa.array(doc)),
                    pa.array([r["at"] for r in rows], pa.int64()),
                    pa.array([r["low"] for r in rows], pa.int32()),
                    pa.array([r["high"] for r in rows], pa.int32()),
                    pa.array([r["done"] for r in rows], pa.bool_()),
                    pa.array([r["context"] for r in rows], pa.binary()),
                ],
                names=["doc", "text_key", "at", "low", "high", "done", "context"],
            )

    return cut


def _parts(length: int, step: int, unit: Unit):
    """Split the open spans of windows into aligned spans of `step` and hash their strings."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            columns = (batch.column(c).to_pylist() for c in ("id", "done", "high", "context", "spans"))
            for key, done, high, context, spans in zip(*columns, strict=True):
                hashes = SubstringHashes(np.frombuffer(context, unit.kind))
                for span in spans:
                    lows = np.arange(span["low"] // step * step, span["high"] + 1, step)
                    low, top = np.maximum(lows, span["low"]), np.minimum(lows + step - 1, span["high"])
                    # `high` is the offset at which the context begins.
                    core = hashes.of(high - lows, high - lows - step + 1 + length) if step > 1 else None
                    whole = hashes.of(high - top, high - low + length)
                    core = whole if core is None else core
                    out.append((np.full(len(lows), key), np.full(len(lows), done), low, top, core + lows.astype(np.uint64), whole))
            if out:
                key, done, low, top, core, whole = map(np.concatenate, zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(done), pa.array(low.astype(np.int32)), pa.array(top.astype(np.int32)), pa.array(_long(core)), pa.array(_long(whole))],
                    names=["id", "done", "low", "high", "core", "whole"],
                )

    return split


def _repeated_windows(documents: DataFrame, length: int, unit: Unit) -> DataFrame:
    """Ranges of units (doc, text_key, start, stop) of all windows that occur elsewhere."""
    with short_lived(documents.sparkSession) as keep:
        with short_lived(documents.sparkSession) as keep_all:
            nodes = keep_all(documents.select("doc", "text_key", "text").mapInArrow(_nodes(length, unit), _NODE), "anchors")
            # Stored, so that Spark can split a frequent core in the join.
            repeated = keep_all(nodes.groupBy("core").count().where("count > 1").select("core"), "repeated-cores")
            nodes = keep(nodes.join(repeated, "core", "left_semi"), "repeated-anchors")
        return stored(_ranges(documents, nodes, length, unit, keep), f"repeated-{unit.name}")


def _ranges(documents: DataFrame, nodes: DataFrame, length: int, unit: Unit, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """What `_repeated_windows` returns, from the anchors whose core occurs elsewhere."""
    span = ["core", "whole", "low", "high"]
    place = F.struct("doc", "text_key", "at")
    classes = keep(nodes.groupBy(*span).agg(F.count("*").alias("copies"), F.min(place).alias("place")), "classes")
    ranges = [F.col("at") - F.col("high"), F.col("at") - F.col("low") + length]
    covered = nodes.join(classes.where("copies > 1").select(*span), span, "left_semi").select(
        "doc", "text_key", ranges[0].alias("start"), ranges[1].alias("stop")
    )
    # A core in several classes leaves its single members open; one member stands for each other class.
    shared = classes.groupBy("core").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1 and least = 1")
    open_nodes = classes.join(shared.select("core"), "core", "left_semi").select("place.*", "low", "high", (F.col("copies") > 1).alias("done"))
    by_text = keep(open_nodes.groupBy("doc", "text_key").agg(F.collect_list(F.struct("at", "low", "high", "done")).alias("nodes")), "open")
    contexts = documents.join(small_enough(by_text), ["doc", "text_key"])
    contexts = contexts.select("doc", "text_key", "text", "nodes").mapInArrow(
        _contexts(length, unit), "doc long, text_key long, at long, low int, high int, done boolean, context binary"
    )
    contexts = keep(contexts.withColumn("id", F.monotonically_increasing_id()), "contexts")
    spans = contexts.select("id", F.array(F.struct("low", "high")).alias("spans"))
    found = []
    for step in STEPS:
        source = contexts.select("id", "done", "high", "context").join(spans, "id")
        parts = keep(source.mapInArrow(_parts(length, step, unit), _PART), "parts")
        whole = parts.groupBy(*span).agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.max("done").alias("done"))
        whole = keep(whole, "wholes")
        hits = whole.where("copies > 1").select(*span)
        found.append(parts.where("not done").join(hits, span, "left_semi").select("id", "low", "high"))
        if step > 1:
            again = whole.groupBy("core").agg(F.count("*").alias("n"), F.max((F.col("copies") == 1) & ~F.col("done")).alias("open")).where("n > 1 and open")
            left = whole.join(again.select("core"), "core", "left_semi")
            spans = left.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    refined = found[0]
    for more in found[1:]:
        refined = refined.unionByName(more)
    refined = refined.join(contexts.select("id", "doc", "text_key", "at"), "id").select(
        "doc", "text_key", ranges[0].alias("start"), ranges[1].alias("stop")
    )
    return covered.unionByName(refined)


def _union(ranges: list[dict]) -> np.ndarray:
    """Disjoint, ordered ranges that cover the same bytes."""
    pairs = np.array(sorted((r["start"], r["stop"]) for r in ranges), np.int64).reshape(-1, 2)
    reach = np.maximum.accumulate(pairs[:, 1])
    new = np.append(True, pairs[1:, 0] > reach[:-1])
    return np.stack([pairs[new, 0], reach[np.append(new[1:], True)]], 1)


def _in_bytes(text: bytes, ranges: list[dict]) -> list[dict]:
    """Ranges of words as ranges of bytes, with the white space that follows."""
    begins = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    return [{"start": begins[r["start"]], "stop": begins[r["stop"]]} for r in ranges]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        data, places = text_bytes(batch.column("text"))
        kept, size, removed, spans, digest = [], [], [], [], []
        for i, ranges in enumerate(batch.column("ranges").to_pylist()):
            text = data[places[i] : places[i + 1]].tobytes()
            size.append(len(text))
            whole = [r for r in ranges or () if r["unit"] == WORDS.name]
            if whole:
                ranges = [r for r in ranges if r["unit"] != WORDS.name] + _in_bytes(text, whole)
            cuts = _union(ranges) if ranges else np.zeros((0, 2), np.int64)
            edges = [0, *cuts.ravel().tolist(), len(text)]
            rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if len(cuts) else text
            removed.append(len(text) - len(rest))
            spans.append(len(cuts))
            digest.append(hashlib.sha256(rest).hexdigest())
            # A cut can split a character; what is left of it goes too.
            kept.append(rest.decode("utf-8", "ignore"))
        out = {
            "n_bytes": pa.array(size, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()),
            "kept_sha256": pa.array(digest, pa.string()),
            "kept_text": pa.array(kept, pa.string()),
        }
        rest = [c for c in batch.schema.names if c not in ("text", "ranges")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *out.values()], names=[*rest, *out])


def remove_repeated_passages(documents: DataFrame, length: int = 400, keep: Sequence[str] = ("doc_id",), words: int | None = None) -> DataFrame:
    """Take out every byte that lies in a `length`-byte string occurring anywhere else.

    `documents` has columns doc_id and text; of the others those in `keep` are
    carried over, unless a result has their name. Every occurrence goes, the
    first included, and occurrences inside one text count. Returns for each row
    also n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 (of
    the bytes left) and kept_text. Null texts count as empty; a repeated row is
    a text of its own. `length` must exceed 256.

    With `words`, which must exceed 32, sequences of that many words that occur
    anywhere else go as well, however few bytes they have. Words are what white
    space parts; how much of it stands between them makes no difference.
    """
    sizes = [(BYTES, length)] + ([(WORDS, words)] if words is not None else [])
    for unit, size in sizes:
        if size <= unit.span:
            raise ValueError(f"a passage must have over {unit.span} {unit.name}")
    results = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    keep = [c for c in keep if c not in [*results.names, "text"]]
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select(
        F.struct(*keep).alias("row"), text.alias("text"), F.xxhash64("doc_id", text).alias("doc"), F.xxhash64(text).alias("text_key")
    )
    found = [_repeated_windows(keyed, size, unit).withColumn("unit", F.lit(unit.name)) for unit, size in sizes]
    ranges = reduce(DataFrame.unionByName, found).groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "stop", "unit")).alias("ranges"))
    cut = keyed.join(ranges, ["doc", "text_key"], "left").select("row", "text", "ranges")
    return cut.mapInArrow(_remove, StructType([cut.schema["row"], *results])).select("row.*", *results.names)
