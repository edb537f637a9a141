"""Short fingerprints of texts whose likeness tells how much two texts share.

A text's prefix hashes are polynomials modulo a prime, one value for each
position. The hash of any span then is a difference of two of them, so all
spans of a text cost one pass, and two spans are compared without reading them.
The fingerprint keeps the smallest span hashes: what two texts have in common
among these estimates what they have in common at all. Where an edited text
departs from its original is found by binary search for their longest common
extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.fingerprints import mix

#: Characters in a span, span hashes in a fingerprint, and characters hashed together.
SPAN, KEPT, BLOCK = 24, 64, 1 << 20
#: Texts of up to SHORT characters also count their spans of SHORT_SPAN.
SHORT, SHORT_SPAN = 96, 3


class _Field:
    """Arithmetic modulo a prime below 2**31: powers of a base and of its inverse, grown on demand."""

    def __init__(self, prime: int, base: int) -> None:
        self.prime, self.bases = prime, (base, pow(base, -1, prime))
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            size = len(self.up)
            self.up, self.down = (
                np.concatenate([powers, powers * np.uint64(pow(base, size, self.prime)) % np.uint64(self.prime)])
                for powers, base in zip((self.up, self.down), self.bases, strict=True)
            )


_FIELDS = (_Field(2**31 - 1, 1_103_515_245), _Field(2**31 - 19, 1_664_525))


class PrefixHashes:
    """Hashes of all prefixes of a text, given as code points, in two fields.

    Unequal spans are taken for equal with a chance of about their length in 2**62.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.n = len(codes)
        self.sums = []
        for field in _FIELDS:
            field.reach(self.n + 1)
            prime = np.uint64(field.prime)
            sums = np.zeros(self.n + 1, np.uint64)
            # +1 keeps zeros from vanishing; sums of up to 2**20 terms below 2**31 fit.
            np.cumsum((codes + np.uint64(1)) * field.up[: self.n] % prime, out=sums[1:])
            self.sums.append(sums % prime)

    def span(self, start: int, length: int) -> tuple[int, ...]:
        """The hash of a span, the same wherever it stands."""
        return tuple(
            (int(sums[start + length]) - int(sums[start])) * int(field.down[start]) % field.prime for field, sums in zip(_FIELDS, self.sums, strict=True)
        )

    def spans(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, in order, both fields in one number."""
        count = max(self.n - length + 1, 0)
        first, second = (
            (sums[length:] + np.uint64(field.prime) - sums[:count]) * field.down[:count] % np.uint64(field.prime)
            for field, sums in zip(_FIELDS, self.sums, strict=True)
        )
        return first << np.uint64(31) | second

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from `start` on equal those of `other` from `other_start` on."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start + low, middle - low) == other.span(other_start + low, middle - low):
                low = middle
            else:
                high = middle - 1
        return low


class _Text:
    """The prefix hashes of one text, in blocks that overlap by a span, and what follows from them."""

    def __init__(self, text: str) -> None:
        self.text = text
        # Lone surrogates can't occur in UTF-8 columns, so every text encodes.
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        step = BLOCK - SPAN + 1
        self.blocks = [PrefixHashes(codes[k : k + BLOCK]) for k in range(0, max(len(codes) - SPAN + 1, 1), step)] if text else []

    def fingerprint(self) -> str:
        least = np.zeros(0, np.uint64)
        for block in self.blocks:
            found = mix(block.spans(min(SPAN, block.n)))
            if len(self.text) <= SHORT:
                found = np.concatenate([found, mix(block.spans(SHORT_SPAN))])
            # Far more than enough of the smallest, unless most spans are repeats.
            likely = found[found < np.uint64(min((1 << 64) - 1, (1 << 64) // len(found) * 4 * KEPT))]
            smallest = np.unique(likely)
            least = np.union1d(least, smallest if len(smallest) >= KEPT else found)[:KEPT]
        return " ".join(f"{x:08x}" for x in np.unique(least >> np.uint64(32)).tolist())

    def same_until(self, other: _Text) -> int:
        shared = 0
        for k, (own, its) in enumerate(zip(self.blocks, other.blocks, strict=False)):
            shared = k * (BLOCK - SPAN + 1) + own.common_extension(0, its, 0)
            if shared < k * (BLOCK - SPAN + 1) + BLOCK:
                break
        return shared


def fingerprint_texts(rows: DataFrame, fingerprints: dict[str, str], compare: tuple[str, str] | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprint one or more text columns of each row.

    `fingerprints` maps each text column to the name of its fingerprint. Returns
    the columns `keep` and the fingerprints, and with `compare`, a pair of these
    text columns, also `same_until`: how many characters both have in common
    from the start on.

    A fingerprint is a list of up to 64 numbers, hexadecimal, in ascending order
    and parted by spaces. Equal texts have equal ones. Short texts, which have
    few spans of the usual 24 characters, also count those of 3. Null counts as
    empty, which has the empty fingerprint. Repeated rows are fingerprinted one
    by one.
    """
    columns = list(fingerprints)
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema] + [f"`{name}` string" for name in fingerprints.values()]
    names = [*keep, *fingerprints.values()]
    if compare:
        schema.append("same_until long")
        names.append("same_until")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[str, tuple[_Text, str]] = {}
        for batch in batches:
            out, shared = {c: [] for c in columns}, []
            for texts in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
                known = recent
                recent = {}
                for name, text in zip(columns, texts, strict=True):
                    text = text or ""
                    if text not in recent:
                        hashed = known.get(text)
                        if not hashed:
                            read = _Text(text)
                            hashed = read, read.fingerprint()
                        recent[text] = hashed
                    out[name].append(recent[text][1])
                if compare:
                    one, other = (recent[texts[columns.index(c)] or ""][0] for c in compare)
                    shared.append(one.same_until(other))
            arrays = [batch.column(c) for c in keep] + [pa.array(x, pa.string()) for x in out.values()]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(shared, pa.int64())] * bool(compare), names=names)

    return rows.select(*dict.fromkeys([*keep, *columns])).mapInArrow(scan, ", ".join(schema))


def likeness(one: Column | str, other: Column | str) -> Column:
    """How much two texts share, from 0 to 1, by their fingerprints.

    Of the smallest numbers of both together, the share that stands in both; it
    estimates the Jaccard similarity of all spans with an error of about 0.06.
    Two empty texts are alike.
    """
    one, other = (F.filter(F.split(x, " "), lambda y: y != "") for x in (one, other))
    smallest = F.slice(F.array_sort(F.array_union(one, other)), 1, KEPT)
    shared = F.size(F.array_intersect(smallest, F.array_intersect(one, other)))
    return F.when(F.size(smallest) == 0, F.lit(1.0)).otherwise(shared / F.size(smallest))
