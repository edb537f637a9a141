"""Exact token counts at every prefix of a text, by dynamic programming.

The encoding of a prefix ends with one certain token, and without it is the
encoding of a shorter prefix. So one pass over a piece of text finds the last
token, and the count, for all its prefixes: of the vocabulary entries that end
at a place, the right one is that which byte-pair merging would leave apart
from the last token before it. Between space-separated chunks counts just add up, so a
table of the counts at chunk ends, and the pass within one chunk, give the count
at every prefix. Questions about budgets and truncation need no further encoding.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from supplyscope.llm.batches import texts
from supplyscope.llm.encoding import BYTE_LEVEL_PIECES, Remembered, byte_ranks, chunks


class PrefixCounts:
    """Token counts of all prefixes of a text, for a byte-level vocabulary."""

    def __init__(self, content: str) -> None:
        settings = json.loads(content)
        self.library = Tokenizer.from_str(content)
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.ranks = byte_ranks(settings)
        #: How long entries are that end with certain two or three bytes, longest first.
        self.lengths: dict[bytes, list[int]] = {}
        for token in sorted(self.ranks, key=len):
            for end in {token[-2:], token[-3:]}:
                shorter = self.lengths.get(end) or [n for n in (1, 2) if n < len(token) and token[-n:] in self.ranks]
                self.lengths[end] = sorted({*shorter, len(token)})
        self.lengths = {end: found[::-1] for end, found in self.lengths.items()}
        merges = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=self.ranks, special_tokens={})._core_bpe
        self.merge = merges.encode_single_piece
        self.pieces = regex.compile(BYTE_LEVEL_PIECES)
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.piece_total = Remembered(lambda piece: self._piece(piece)[-1])
        self.count = Remembered(lambda chunk: self.total(" " + chunk))

    def _stay_apart(self, one: bytes, other: bytes) -> bool:
        pair = (one, other)
        if pair not in self.apart:
            if len(self.apart) > 1_000_000:
                self.apart.clear()
            self.apart[pair] = self.merge(one + other) == [self.ranks[one], self.ranks[other]]
        return self.apart[pair]

    def _piece(self, piece: str) -> list[int]:
        """Counts at each character of a piece that the vocabulary's splitting leaves whole."""
        data = piece.encode()
        last, counts = [b""], [0]
        ranks, apart, lengths = self.ranks, self.apart, self.lengths
        for end in range(1, len(data) + 1):
            for size in lengths.get(data[max(end - 3, 0) : end]) or lengths.get(data[max(end - 2, 0) : end]) or (1,):
                start = end - size
                token = data[start:end] if start >= 0 else b""
                if token not in ranks:
                    continue
                if start:
                    known = apart.get((last[start], token))
                    if not (self._stay_apart(last[start], token) if known is None else known):
                        continue
                last.append(token)
                counts.append(counts[start] + 1)
                break
        if len(data) == len(piece):
            return counts[1:]
        return [counts[end + 1] for end in range(len(data)) if end + 1 == len(data) or data[end + 1] & 0xC0 != 0x80]

    def total(self, chunk: str) -> int:
        """The token count of a whole chunk: its pieces' counts at their last characters."""
        if any(s in chunk for s in self.special):
            return len(self.library.encode(chunk, add_special_tokens=False).ids)
        return sum(map(self.piece_total.__getitem__, self.pieces.findall(chunk)))

    def prefixes(self, chunk: str) -> list[int]:
        """The token count at each character of a chunk."""
        if any(s in chunk for s in self.special):
            return [len(self.library.encode(chunk[: k + 1], add_special_tokens=False).ids) for k in range(len(chunk))]
        counts: list[int] = []
        before = 0
        for found in self.pieces.finditer(chunk):
            piece = found[0]
            own = self._piece(piece)
            counts += [before + n for n in own]
            if len(piece) > 2 and piece[0] == "'" and piece[1].isalpha():
                counts[-2] = before + 2  # only the whole contraction is one piece
            before = counts[-1]
        for run in regex.finditer(r"\s{2,}(?=\S)", chunk):
            # White space at the end of a prefix is one piece; before a word its last character is apart.
            start, end = run.span()
            counts[end - 1] = (counts[start - 1] if start else 0) + self._piece(run[0])[-1]
        return counts

    def table(self, text: str) -> PrefixTable:
        first, *rest = chunks(text)
        self.count.trim()
        self.piece_total.trim()
        own = [self.total(first) if first else 0, *map(self.count.__getitem__, rest)]
        return PrefixTable(self, first, rest, np.cumsum(own))


class PrefixTable(NamedTuple):
    """The stored counts of one text: at the end of each of its chunks."""

    source: PrefixCounts
    first: str
    rest: list[str]
    counts: np.ndarray

    def longest_within(self, budget: int) -> int:
        """The length of the longest prefix of at most `budget` tokens."""
        whole = int(np.searchsorted(self.counts, budget, "right"))
        chunks = [self.first, *(" " + c for c in self.rest[: max(whole, 0)])]
        length = sum(map(len, chunks[:whole]))
        if whole == len(self.counts):
            return length
        left = budget - (int(self.counts[whole - 1]) if whole else 0)
        fits = [k + 1 for k, n in enumerate(self.source.prefixes(chunks[whole])) if n <= left]
        return length + (fits[-1] if fits else 0)


@functools.lru_cache(maxsize=2)
def _worker_counts(content: str) -> PrefixCounts:
    """The counts of a Python worker, which runs many tasks."""
    return PrefixCounts(content)


def _count(content, budget: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _worker_counts(content.value)
        for batch in batches:
            rows = []
            for text in texts(batch.column("text")):
                counts = table.table(text)
                total = int(counts.counts[-1])
                fits = counts.longest_within(budget) if total > budget else len(text)
                rows.append((len(text.encode()), total, total > budget, fits))
            size, total, over, fits = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(total, pa.int64()), pa.array(over, pa.bool_()), pa.array(fits, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "chars_within_limit"],
            )

    return scan


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every text, and find how much of it fits a limit.

    `documents` has columns doc_id and text; others are ignored. `tokenizer` is
    the content of a byte-level tokenizer file. Null texts count as empty and
    have no tokens. Returns for each row doc_id, n_bytes, n_tokens, over_limit
    and chars_within_limit: the length of the longest prefix within the limit.
    """
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_within_limit long"
    return documents.select("doc_id", "text").mapInArrow(_count(content, limit), schema)
