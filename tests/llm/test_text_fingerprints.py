"""Fingerprints of texts against plain comparisons, on small invented texts."""

import random

import numpy as np

from supplyscope.llm import text_fingerprints
from supplyscope.llm.text_fingerprints import PrefixHashes, fingerprint_texts, likeness

rng = random.Random(3)


def prose(n):
    return "".join(rng.choice("abcdefgh ijklmnop é漢🙂\n") for _ in range(n))


def codes(text):
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def test_spans_are_equal_exactly_when_their_characters_are():
    text = "".join(rng.choice("ab\0") for _ in range(200))
    hashes = PrefixHashes(codes(text))
    for width in (1, 3, 7):
        spans = hashes.spans(width).tolist()
        assert len(spans) == 200 - width + 1
        assert len(set(spans)) == len({text[k : k + width] for k in range(len(spans))})
        assert all((hashes.span(5, width) == hashes.span(k, width)) == (text[5 : 5 + width] == text[k : k + width]) for k in range(len(spans)))


def test_longest_common_extension():
    one, other = prose(90) + "same part of both" + prose(40), "x" + prose(10) + "same part of both"
    a, b = PrefixHashes(codes(one)), PrefixHashes(codes(other))
    for i in range(0, len(one), 3):
        for j in range(len(other)):
            plain = 0
            while i + plain < len(one) and j + plain < len(other) and one[i + plain] == other[j + plain]:
                plain += 1
            assert a.common_extension(i, b, j) == plain


def test_fingerprints_tell_edited_from_other_texts(spark, monkeypatch):
    base = prose(3000)
    pairs = {"equal": (base, base), "edited": (base, base[:2000] + prose(1000)), "other": (base, prose(3000)), "short": ("A few words only", "A few words more"),
             "empty": (None, ""), "one empty": (base, None), "repeats": ("ab" * 5000, "ab" * 4000)}
    rows = spark.createDataFrame([(name, *pair, 1) for name, pair in pairs.items()], "doc_id string, text string, version string, same_until int")
    names = {"text": "fingerprint", "version": "version_fingerprint"}
    found = fingerprint_texts(rows, names, compare=("text", "version")).withColumn("near", likeness("fingerprint", "version_fingerprint"))
    found = {r.doc_id: r for r in found.collect()}
    assert [found[x].near for x in ("equal", "empty", "one empty", "repeats", "other")] == [1, 1, 0, 1, 0]
    # A third of the text replaced leaves half of all spans in common.
    assert 0.3 < found["edited"].near < 0.7 and 0.3 < found["short"].near < 1
    same = {name: next((k for k, (a, b) in enumerate(zip(x or "", y or "")) if a != b), min(len(x or ""), len(y or ""))) for name, (x, y) in pairs.items()}
    assert {name: r.same_until for name, r in found.items()} == same


def test_long_texts_are_hashed_in_blocks_with_the_same_result(monkeypatch):
    text = prose(5000)
    whole, changed = text_fingerprints._Text(text), text_fingerprints._Text(text[:3500] + "#" + text[3501:])
    expected = whole.fingerprint(), whole.same_until(changed), whole.same_until(whole)
    monkeypatch.setattr(text_fingerprints, "BLOCK", 1000)
    whole, changed = text_fingerprints._Text(text), text_fingerprints._Text(text[:3500] + "#" + text[3501:])
    assert len(whole.blocks) > 4
    assert (whole.fingerprint(), whole.same_until(changed), whole.same_until(whole)) == expected == (expected[0], 3500, 5000)


def test_without_rows_there_are_no_fingerprints(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprint_texts(empty, {"text": "fingerprint"}).collect() == []
