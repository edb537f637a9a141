"""The filter audit against plain loops over all orders, on small invented texts."""

import collections
import itertools
import re

import pytest

from supplyscope.llm.filter_audit import TextTrie, audit_filters, failed_filters

SCHEMA = "doc_id long, text string, lang string, n string, fails string"
LABELS = "doc_id long, quality int, toxic int"


def invented():
    words = [f"word{k}" for k in range(260)]
    long, other = " ".join(words), " ".join(reversed(words))
    texts = [long, long, long + " end", long + " END OF IT ALL, REALLY, THE VERY LAST LINE " * 3, other, other + " 5%", "few words", "few words", "", None, "few\x0bwords"]
    texts += ["again and " * 150, "again and " * 150, "été " * 220, " \t\n", long[:40], long[:40] + "x"]
    rows = [(k, t, ("en", "de", None, "")[k % 4], "clash", "clash") for k, t in enumerate(texts)]
    return [*rows, rows[1], (None, long, "en", None, None), (None, "only here", "en", None, None)]


def plain_failures(rows):
    ids = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        ids[text or ""].append(float("inf") if doc_id is None else doc_id)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text))]
        fails.append(min(ids[text]) < (float("inf") if doc_id is None else doc_id))
        yield doc_id, lang or "", sum(f << k for k, f in enumerate(fails))


@pytest.mark.parametrize("trie_bytes", [1 << 20, 100])
def test_failed_filters(spark, trie_bytes):
    rows = invented()
    found = failed_filters(spark.createDataFrame(rows, SCHEMA).repartition(4), trie_bytes=trie_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_failures(rows), key=str)


def test_audit_of_all_orders(spark):
    rows = invented()
    labels = [(0, 1, 0), (1, 1, 1), (1, 0, 0), (6, 1, 1), (7, None, 1), (12, 1, None), (None, 1, 1), (99, 1, 1)]
    good, toxic = {0, 1, 6, 12}, {1, 6, 7}
    documents = [(i, part, {"ABCDE"[k] for k in range(5) if mask >> k & 1}) for i, part, mask in plain_failures(rows)]
    expected, removals = {}, collections.Counter()
    for order in itertools.permutations("ABCDE"):
        for part in {d[1] for d in documents}:
            left = [d for d in documents if d[1] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                failing = [d for d in documents if d[1] == part and name in d[2]]
                lost = [sum(d[0] in chosen for d in gone) for chosen in (good, toxic)]
                expected[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(d[2] == {name} for d in failing), *lost]
                removals[part, name] += len(gone)
    found = audit_filters(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len(expected) == 3 * 120 * 5
    for part, order, step, *counts, shapley in found:
        assert counts == expected[part, order, step], (part, order, step)
        assert shapley == removals[part, order[step - 1]]


def test_trie_keeps_the_smallest_id_of_each_text():
    trie, texts = TextTrie(), [b"abc", b"", b"abcd", b"ab", b"abd", b"abc", b"x", b"", b"abcd"]
    ends = [trie.insert(text, 10 - k) for k, text in enumerate(texts)]
    assert [end.least for end in ends] == [5, 3, 2, 7, 6, 5, 4, 3, 2]


def test_without_documents_there_are_no_rows(spark):
    assert audit_filters(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)).collect() == []
