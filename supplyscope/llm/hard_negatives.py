"""Hard negatives for contrastive training: rows of another label that score close to a positive.

The vectors are packed into an R-tree by sort-tile-recursive: Spark cuts them
into slabs along the first coordinate, and tasks cut each slab along the next
ones, down to pages. A page's bounding box gives an interval for every
coordinate, and so an interval for its inner products with an anchor. Pages
are visited best first. One is left out when its interval lies outside the
scores asked for, or strictly below the k-th best found so far.

Anchors are searched in blocks. Every block meets every slab once, as one row
of a join, so neither side has to fit into a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.llm.batches import stored

#: Rows in a page of the tree, in a packed slab, and anchors searched together.
PAGE, SLAB, BLOCK = 256, 8192, 256
#: Blocks whose best rows a task keeps from slab to slab.
HELD = 64
#: Integers up to this size are exact as doubles.
_EXACT = 2.0**53

_SLABS = "slab long, ids binary, labels binary, vectors binary, lows binary, highs binary"
_BLOCKS = "block long, anchor_ids binary, anchor_labels binary, anchors binary, owners binary, positive_ids binary, positive_scores binary"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _integers(column: pa.Array, width: int) -> np.ndarray:
    """One row of `width` values floor(256 * x) for each list; shorter lists end in zeros."""
    lists = column.cast(pa.large_list(pa.float64()))
    out = np.zeros((len(lists), width))
    sizes = np.diff(np.asarray(lists.offsets))
    filled = np.arange(width) < sizes[:, None]
    out[filled] = np.floor(256 * np.asarray(lists.flatten()))
    return out


def _page_order(vectors: np.ndarray, rows: np.ndarray, at: int = 0) -> np.ndarray:
    """Order rows so that each run of PAGE rows is close together: sort, cut into tiles, go on inside."""
    pages, left = -(-len(rows) // PAGE), vectors.shape[1] - at
    if pages <= 1 or left <= 0:
        return rows
    rows = rows[np.argsort(vectors[rows, at], kind="stable")]
    tiles = max(2, int(np.ceil(pages ** (1 / left))))
    step = -(-pages // tiles) * PAGE
    return np.concatenate([_page_order(vectors, rows[k : k + step], at + 1) for k in range(0, len(rows), step)])


def _pack_slabs(width: int):
    """Rows in order of the first coordinate, as packed slabs with the bounding boxes of their pages."""

    def pack(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        order = _page_order(vectors, np.arange(len(ids)), at=1)
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), PAGE)
        lows, highs = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)
        values = [x.tobytes() for x in (ids, labels, vectors, lows, highs)]
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[0]]), *(pa.array([v], pa.binary()) for v in values)], names=["slab", "ids", "labels", "vectors", "lows", "highs"]
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            parts = np.asarray(batch.column("vec_id")), np.asarray(batch.column("label")), _integers(batch.column("embedding"), width)
            held.append(parts)
            if sum(len(x[0]) for x in held) >= SLAB:
                whole = [np.concatenate(x) for x in zip(*held, strict=True)]
                full = len(whole[0]) // SLAB * SLAB
                for k in range(0, full, SLAB):
                    yield pack(*(x[k : k + SLAB] for x in whole))
                held = [tuple(x[full:] for x in whole)]
        if held and sum(len(x[0]) for x in held):
            yield pack(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return scan


def _pack_blocks(width: int):
    """Anchors in blocks, with one question for each of their positives, or one for an anchor without any."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(k, BLOCK)
                asked = [(row, p["vec_id"], p["score"]) for row, found in enumerate(batch.column("positives").to_pylist()) for p in found]
                owners, ids, scores = np.array(asked, np.int64).reshape(-1, 3).T
                anchor_ids = np.asarray(batch.column("vec_id"))
                values = [anchor_ids, np.asarray(batch.column("label")), _integers(batch.column("embedding"), width), owners, ids, scores]
                names = ["block", "anchor_ids", "anchor_labels", "anchors", "owners", "positive_ids", "positive_scores"]
                yield pa.RecordBatch.from_arrays([pa.array([anchor_ids[0]]), *(pa.array([v.tobytes()], pa.binary()) for v in values)], names=names)

    return scan


def _inner_products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    if exact:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return (whole(a) @ whole(b).T).astype(np.int64)


class _BlockSearch:
    """The best rows for each question of one block of anchors, over all slabs shown to it."""

    def __init__(self, block: dict, k: int, window: tuple[int, int] | None) -> None:
        self.k, self.window = k, window
        self.ids, self.labels, self.owners, self.positive_ids, self.scores = (
            np.frombuffer(block[name], np.int64) for name in ("anchor_ids", "anchor_labels", "owners", "positive_ids", "positive_scores")
        )
        self.vectors = np.frombuffer(block["anchors"]).reshape(len(self.ids), -1)
        if window:
            # 50 p <= 100 n <= 95 p holds for whole n from ceil(50 p / 100) to floor(95 p / 100).
            scores = self.scores.tolist()
            self.low = np.array([-(-p * window[0] // 100) for p in scores], np.int64)
            self.high = np.array([p * window[1] // 100 for p in scores], np.int64)
        else:
            self.low, self.high = (np.full(len(self.owners), x) for x in (np.iinfo(np.int64).min, np.iinfo(np.int64).max))
        self.best = [np.zeros(0, np.int64) for _ in range(3)]

    def visit(self, slab: dict) -> None:
        ids, labels = np.frombuffer(slab["ids"], np.int64), np.frombuffer(slab["labels"], np.int64)
        vectors, lows, highs = (np.frombuffer(slab[name]).reshape(-1, self.vectors.shape[1]) for name in ("vectors", "lows", "highs"))
        exact = np.abs(self.vectors).max(initial=0) * np.abs(vectors).max(initial=0) * max(vectors.shape[1], 1) < _EXACT
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        if exact:
            most, least = up @ highs.T + down @ lows.T, up @ lows.T + down @ highs.T
        else:
            most, least = np.full((2, len(self.ids), len(lows)), np.inf) * np.array([1, -1])[:, None, None]
        queue = [(-bound, page) for page, bound in enumerate(most.max(axis=0, initial=-np.inf).tolist())]
        heapq.heapify(queue)
        while queue:
            _, page = heapq.heappop(queue)
            asked = np.flatnonzero((most[self.owners, page] >= self.low) & (least[self.owners, page] <= self.high))
            if not len(asked):
                continue
            rows = slice(page * PAGE, (page + 1) * PAGE)
            anchors, place = np.unique(self.owners[asked], return_inverse=True)
            scores = _inner_products(self.vectors[anchors], vectors[rows], exact)[place]
            same = self.labels[self.owners[asked], None] == labels[rows]
            fits = ~same if self.window else same & (self.ids[self.owners[asked], None] != ids[rows])
            question, row = np.nonzero(fits & (scores >= self.low[asked, None]) & (scores <= self.high[asked, None]))
            if len(question):
                self._keep(asked[question], scores[question, row], ids[rows][row])

    def _keep(self, questions: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        questions, scores, ids = (np.concatenate(x) for x in zip(self.best, (questions, scores, ids), strict=True))
        order = np.lexsort((ids, -scores, questions))
        questions = questions[order]
        place = np.arange(len(order)) - np.searchsorted(questions, questions)
        kept = place < self.k
        self.best = [questions[kept], scores[order][kept], ids[order][kept]]
        last = place == self.k - 1
        # Equal scores stay of interest: a smaller id comes first.
        self.low[questions[last]] = scores[order][last]

    def results(self) -> pa.RecordBatch:
        question, scores, ids = self.best
        columns = [self.ids[self.owners[question]], self.positive_ids[question], self.scores[question], ids, scores]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _search(k: int, window: tuple[int, int] | None):
    """Search pairs of a block and a slab; what a block has found in one slab is its bound in the next."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, _BlockSearch] = {}
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                row = {name: value.as_buffer() if pa.types.is_binary(value.type) else value.as_py() for name, value in row.items()}
                search = held.pop(row["block"], None) or _BlockSearch(row, k, window)
                held[row["block"]] = search
                search.visit(row)
                if len(held) > HELD:
                    yield held.pop(next(iter(held))).results()
        for search in held.values():
            yield search.results()

    return scan


def _best_rows(slabs: DataFrame, anchors: DataFrame, width: int, groups: int, k: int, window: tuple[int, int] | None) -> DataFrame:
    blocks = anchors.mapInArrow(_pack_blocks(width), _BLOCKS).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = blocks.join(slabs.withColumn("part", F.pmod(F.xxhash64("slab"), F.lit(groups)).cast("int")), "part").drop("part", "slab")
    found = pairs.mapInArrow(_search(k, window), _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchor: str, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """The best-scoring rows of another label for each anchor and each of its positives.

    `vectors` has columns vec_id, embedding (array of numbers) and label (whole
    number); others are ignored. `anchor` is a condition on them. A component x
    counts as floor(256 * x), and the score of two rows is their inner product;
    shorter vectors end in zeros. Higher scores come first, then smaller vec_id.

    An anchor's positives are the first `positives` other rows of its label.
    For each, this returns the first `negatives` rows of other labels whose
    score lies between the two percentages `window` of the positive's score:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. A positive with a negative score has none.

    Rows with a null vec_id, label, vector or component, or with one that is
    not finite, take no part. Repeated rows count one by one, but an anchor's
    vec_id is never its own positive, and an anchor that occurs twice is
    searched once. Scores must fit into 64 bits.
    """
    spark = vectors.sparkSession
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(sound)
    is_anchor = F.expr(anchor).alias("is_anchor")
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor)
    # The id breaks ties, so that copies of one vector don't all land in one task.
    ranged = rows.repartitionByRange(F.element_at(F.concat("embedding", F.array(F.lit(0.0))), 1), "vec_id")
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    slabs = stored(ranged.sortWithinPartitions(F.element_at(F.concat("embedding", F.array(F.lit(0.0))), 1)).drop("is_anchor").mapInArrow(_pack_slabs(width), _SLABS), "slabs")

    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = stored(anchors.select("vec_id", "row.*"), "anchors")
    anchors = anchors.repartition(anchors.count() // (16 * BLOCK) + 1)
    groups = max(spark.sparkContext.defaultParallelism, 1) * 2
    nothing = F.array(F.struct(F.lit(0).cast("long").alias("vec_id"), F.lit(0).cast("long").alias("score")))
    best = stored(_best_rows(slabs, anchors.withColumn("positives", nothing), width, groups, positives, None), "positives")
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))  # at most `positives` each
    asked = anchors.join(best.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = _best_rows(slabs, asked, width, groups, negatives, window)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
