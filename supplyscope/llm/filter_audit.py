"""What each quality filter removes, alone and after others, in every order they could run.

Four filters look at one text: too few words, too repetitive, too many
capitals, unwanted symbols. The fifth asks whether another document with a
smaller id has the same text. That is answered by radix tries: documents are
range-partitioned by prefixes of their texts, which are longer where many
texts begin alike, and each task puts whole texts into a compressed trie whose
terminals hold the smallest id. Copies are first reduced within each batch, so
a text that makes up a third of the corpus isn't sent a million times.

A document's failures form a mask of five bits. The corpus then is a small
table of counts for each mask, from which all orders are worked out.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.batches import stored

#: The filters, in the order of their bits.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Texts that begin alike form one trie, up to this many bytes; beyond, the prefix gets longer.
TRIE_BYTES = 8 << 20
_FIRST_PREFIX, _DEEPER = 32, 8
#: Stands for a null id, behind all others.
_NO_ID = 1 << 63


class _Node:
    __slots__ = ("children", "least")

    def __init__(self) -> None:
        self.children: dict[int, tuple[bytes, _Node]] = {}
        self.least = _NO_ID


def _common(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of `label` stand in `text` from `at` on."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of whole texts; the node where a text ends holds its smallest id."""

    def __init__(self) -> None:
        self.root = _Node()

    def insert(self, text: bytes, doc_id: int) -> _Node:
        node, at = self.root, 0
        while at < len(text):
            label, child = node.children.get(text[at], (b"", None))
            if child is None:
                child = _Node()
                node.children[text[at]] = text[at:], child
                at = len(text)
            elif text.startswith(label, at):
                at += len(label)
            else:
                shared = _common(label, text, at)
                fork = _Node()
                fork.children[label[shared]] = label[shared:], child
                node.children[text[at]] = label[:shared], fork
                child = fork
                at += shared
            node = child
        node.least = min(node.least, doc_id)
        return node


def _ids(column: pa.Array) -> list[int]:
    return [_NO_ID if x is None else x for x in column.to_pylist()]


def _text_failures(min_words: int, distinct_percent: int, capitals_percent: int, symbols: str):
    """Rows (doc_id, part, fails, text); only the first of equal texts in a batch keeps its text."""
    unwanted = symbols.encode()

    def fails(text: bytes, n_chars: int) -> int:
        words = text.split()  # at ASCII white space
        mask = len(words) < min_words
        mask |= (100 * len(set(words)) < distinct_percent * len(words)) << 1
        mask |= (100 * (len(text) - len(text.translate(None, _CAPITALS))) > capitals_percent * n_chars) << 2
        return mask | (len(text.translate(None, unwanted)) < len(text)) << 3

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pc.fill_null(batch.column("text"), "")
            texts, ids, trie = column.cast(pa.binary()).to_pylist(), _ids(batch.column("doc_id")), TextTrie()
            ends = [trie.insert(text, doc_id) for text, doc_id in zip(texts, ids, strict=True)]
            copies = [end.least < doc_id for end, doc_id in zip(ends, ids, strict=True)]
            masks = [fails(t, n) | copy * _COPY for t, n, copy in zip(texts, pc.utf8_length(column).to_pylist(), copies, strict=True)]
            first = pc.if_else(pa.array(copies, pa.bool_()), None, column)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), first], names=["doc_id", "part", "fails", "text"])

    return scan


def _find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set the copy bit of documents whose text also belongs to a smaller id; rows come sorted by prefix."""

    done: list[tuple] = []
    group: list[tuple] = []

    def close_group() -> None:
        done.extend((doc_id, part, mask | (end.least < doc_id) * _COPY) for doc_id, part, mask, end in group)
        group.clear()

    def decided() -> pa.RecordBatch:
        ids, parts, masks = zip(*done, strict=True)
        done.clear()
        ids = [None if x == _NO_ID else x for x in ids]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.string()), pa.array(masks, pa.int32())], names=["doc_id", "part", "fails"])

    prefix, trie = None, TextTrie()
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        columns = (batch.column(name).to_pylist() for name in ("prefix", "part", "fails"))
        for doc_id, text, own, part, mask in zip(_ids(batch.column("doc_id")), texts, *columns, strict=True):
            if own != prefix:
                close_group()
                prefix, trie = own, TextTrie()
            group.append((doc_id, part, mask, trie.insert(text, doc_id)))
        if done:
            yield decided()
    close_group()
    if done:
        yield decided()


def _with_prefix(rows: DataFrame, limit: int) -> DataFrame:
    """Add `prefix`, the beginning of each text, so long that texts that share it have at most `limit` bytes.

    Texts that share a whole prefix and are all equal need no longer one.
    """
    length = _FIRST_PREFIX
    rows = rows.withColumn("prefix", F.left("text", F.lit(length)))
    while True:
        key = F.xxhash64("text")
        heavy = rows.where(F.length("prefix") == length).groupBy("prefix").agg(F.sum(F.octet_length("text")).alias("bytes"), F.min(key).alias("a"), F.max(key).alias("b"))
        heavy = stored(heavy.where((F.col("bytes") > limit) & (F.col("a") != F.col("b"))).select("prefix", F.lit(True).alias("heavy")), "heavy-prefixes")
        if heavy.isEmpty():
            return rows
        length *= _DEEPER
        rows = rows.join(heavy, "prefix", "left").withColumn("prefix", F.when(F.col("heavy"), F.left("text", F.lit(length))).otherwise(F.col("prefix"))).drop("heavy")


def failed_filters(
    documents: DataFrame,
    min_words: int = 200,
    distinct_percent: int = 50,
    capitals_percent: int = 3,
    symbols: str = "#$%&*|",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Which filters each document fails, as a mask: doc_id, part, fails.

    `documents` has columns doc_id, text and lang; others are ignored. The
    lowest bit stands for A. A: under `min_words` words. B: distinct words
    under `distinct_percent` of all. C: A-Z over `capitals_percent` of the
    characters. D: holds one of `symbols`. E: a smaller doc_id has the same
    text. Words are runs without ASCII white space. `part` is the language.

    Null texts count as empty, and a null language as an empty one. Among equal
    texts, rows with the smallest doc_id pass E, also when it is repeated; a
    null doc_id comes after all others.
    """
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    screen = _text_failures(min_words, distinct_percent, capitals_percent, symbols)
    screened = stored(rows.mapInArrow(screen, "doc_id long, part string, fails int, text string"), "screened")
    firsts = _with_prefix(screened.where("text is not null"), trie_bytes)
    firsts = firsts.repartitionByRange("prefix").sortWithinPartitions("prefix")
    found = firsts.mapInArrow(_find_copies, "doc_id long, part string, fails int")
    return screened.where("text is null").select("doc_id", "part", "fails").unionByName(found)


def _orders(spark) -> DataFrame:
    """Every order of the filters, one row for each step, with the masks of its filter and of those before."""
    rows = []
    for number, order in enumerate(itertools.permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            rows.append((number, "".join(order), step, name, bit, before))
            before |= bit
    return spark.createDataFrame(rows, "number int, filter_order string, step int, filter string, bit int, before int")


def _documents_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")


def audit_filters(documents: DataFrame, labels: DataFrame, **filters) -> DataFrame:
    """What each filter removes in each language, for all 120 orders in which the five can run.

    `filters` are passed to :func:`failed_filters`, which describes them and the
    columns of `documents`. `labels` has columns doc_id, quality and toxic (1 or
    0); a document is good or toxic if any of its labels says so.

    Returns for each part (language), filter_order and step (1 to 5): kept,
    documents left after this step; removed, by this step; redundant, failing
    its filter but removed earlier; unique_fails, failing its filter only;
    good_lost and toxic_lost, the good and toxic ones among the removed; and
    shapley, what its filter removes summed over all orders. Without documents
    there are no rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = failed_filters(documents, **filters).join(marks, "doc_id", "left")
    masks = failed.groupBy("part", "fails", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.count("*").alias("n"))
    orders = _orders(documents.sparkSession)
    steps = masks.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(119)))).join(F.broadcast(orders), "number")
    own, earlier = F.col("fails").bitwiseAND(F.col("bit")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0
    report = steps.groupBy("part", "filter_order", "step", "filter").agg(
        _documents_where(~own & ~earlier).alias("kept"),
        _documents_where(own & ~earlier).alias("removed"),
        _documents_where(own & earlier).alias("redundant"),
        _documents_where(F.col("fails") == F.col("bit")).alias("unique_fails"),
        _documents_where(own & ~earlier & F.col("good")).alias("good_lost"),
        _documents_where(own & ~earlier & F.col("toxic")).alias("toxic_lost"),
    )
    report = stored(report, "filter-report")
    shares = report.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return report.join(shares, ["part", "filter"]).drop("filter").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
