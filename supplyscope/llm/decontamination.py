"""Search of a corpus for passages of benchmark items.

All windows of the items' words form one Aho-Corasick automaton. Each document
is put into the same plain form and run through it once, whatever the number of
windows, and hits are mapped back to places in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyscope.llm.batches import stored, texts

#: Bytes of benchmark text in one automaton, which takes about 500 times as much memory.
AUTOMATON_BYTES = 1 << 20
#: Letters, digits and everything beyond ASCII make words; A-Z is lower-cased.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def _plain_words(text: str) -> list[str]:
    # One letter for each byte, which the automaton stores compactly.
    return text.encode().translate(_PLAIN).decode("latin-1").split(" ")


def _words(text: str) -> list[str]:
    return [w for w in _plain_words(text) if w]


def _automaton(items: list[tuple[object, str]], width: int) -> ahocorasick.Automaton:
    """Map each window, between spaces, to its number of words and the items that have it."""
    windows: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - width + 1) if words else 0):
            window = words[k : k + width]
            windows.setdefault(f" {' '.join(window)} ", (len(window), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for window, value in windows.items():
        automaton.add_word(window, value)
    automaton.make_automaton()
    return automaton


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as character ranges of the original text."""
    data = text.encode()
    words = [m.span() for m in _WORD.finditer(data)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    return [
        {"start": len(data[: words[a][0]].decode()), "stop": len(data[: words[b - 1][1]].decode())}
        for a, b in zip(edges[::2], edges[1::2], strict=True)
    ]


def _hits(text: str, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, set[str]]:
    """Which words of a text lie in a window, and the items that have such windows."""
    words = _words(text)
    plain = f" {' '.join(words)} "
    hit, found = np.zeros(len(words), bool), set()
    hits = [(end, *value) for end, value in automaton.iter(plain)] if len(automaton) else []
    if hits:
        spaces = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
        after = np.searchsorted(spaces, [end for end, _, _ in hits])
        for stop, (_, n, own) in zip(after.tolist(), hits, strict=True):
            hit[stop - n : stop] = True
            found |= own
    return hit, set(map(str, found))


def _report(batch: pa.RecordBatch, hits: Iterable[tuple[np.ndarray, set[str]]], keep: list[str]) -> pa.RecordBatch:
    rows = []
    for text, (hit, found) in zip(texts(batch.column("text")), hits, strict=True):
        names = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        rows.append((len(hit), int(hit.sum()), len(found), names, bool(found), _spans(text, hit) if found else []))
    columns = list(zip(*rows, strict=True)) or [()] * 6
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(c) for c in keep), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
        names=[*keep, "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"],
    )


def _scan(items, width: int, keep: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items.value, width)
        for batch in batches:
            yield _report(batch, (_hits(text, automaton) for text in texts(batch.column("text"))), keep)

    return scan


def _scan_part(items, width: int):
    """The texts that one part of the benchmark hits: their digest, one byte for each word, and the items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items.value, width)
        for batch in batches:
            hits = [_hits(text, automaton) for text in texts(batch.column("text"))]
            rows = [(key, hit.tobytes(), sorted(found)) for key, (hit, found) in zip(batch.column("digest").to_pylist(), hits, strict=True) if found]
            columns = list(zip(*rows, strict=True)) or [()] * 3
            kinds = [pa.string(), pa.binary(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["digest", "hit", "items"])

    return scan


def _merge_parts(keep: list[str]):
    def merged(text: str, parts: list[dict] | None) -> tuple[np.ndarray, set[str]]:
        if not parts:
            return np.zeros(len(_words(text)), bool), set()
        hit = np.logical_or.reduce([np.frombuffer(part["hit"], bool) for part in parts])
        return hit, {item for part in parts for item in part["items"]}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _report(batch, map(merged, texts(batch.column("text")), batch.column(batch.num_columns - 1).to_pylist()), keep)

    return scan


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, width: int = 10, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Find the words of each document that lie in a window of benchmark words.

    `documents` has a column text, `benchmark` item_id and text; of the others
    those in `keep` are carried over, unless a result has their name. A window is `width` consecutive words of an item; an
    item with fewer words is one window. Null texts have no words. Returns for
    each row also n_words, n_hit (words in an occurrence of a window),
    n_items (items with such windows), items_sha256 (of their sorted ids,
    joined by commas), contaminated and spans (runs of hit words as character
    ranges of the text).

    Each task holds the automaton. One for more than AUTOMATON_BYTES of text
    would not fit, so a larger benchmark is searched for in parts, with one
    scan of the documents for each, and their hits are put together.
    """
    schema = StructType.fromDDL(
        "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, spans array<struct<start: long, stop: long>>"
    )
    keep = [c for c in keep if c not in schema.names]
    result = StructType([*(documents.schema[c] for c in keep), *schema])
    rows = documents.select(*dict.fromkeys([*keep, "text"]))

    items = benchmark.where("text is not null").select("item_id", "text")
    n_parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // AUTOMATON_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(n_parts, 1)))

    def shared(k: int) -> Broadcast:
        return documents.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in items.where(part == k).collect()])

    if n_parts <= 1:
        return rows.mapInArrow(_scan(shared(0), width, keep), result)
    digest = F.sha2("text", 256)
    keyed = documents.select(digest.alias("digest"), "text")
    found = [stored(keyed.mapInArrow(_scan_part(shared(k), width), "digest string, hit binary, items array<string>"), "benchmark-part") for k in range(n_parts)]
    # Copies of a text have equal hits, so each part leaves one entry for a text.
    hits = reduce(DataFrame.unionByName, found).groupBy("digest").agg(F.collect_set(F.struct("hit", "items")).alias("parts"))
    rows = rows.select(F.struct("*").alias("row"), digest.alias("digest")).join(stored(hits, "benchmark-hits"), "digest", "left")
    # The last column; its name is longer than that of any other.
    parts = F.col("parts").alias("-".join(["parts", *keep]))
    return rows.select("row.*", parts).mapInArrow(_merge_parts(keep), result)
