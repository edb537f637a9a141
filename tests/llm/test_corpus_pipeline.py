"""Each stage of the corpus pipeline acts on planted rows and leaves the caller's columns alone."""

import random

import pytest

import corpus_pipeline
from supplyscope.sources.io import table_path

SCHEMA = "doc_id long, text string, lang string, n_chars long, severity string, n_words string, n_bytes string, text_key string, document string"
rng = random.Random(21)


def prose(n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    item = prose(30)
    # The insult is made up, so that no real one is needed.
    texts = {k: f"{prose(40)} {'grobnik' if k % 5 == 0 else ''}".strip() for k in range(100)}
    base, passage = prose(100), prose(55)
    texts |= {201: base, 202: base, 203: f"{base} end", 211: f"{prose(20)} {passage} {prose(20)}", 212: f"{prose(9)} {passage}", 221: f"{prose(20)} {' '.join(item.split()[5:17])} {prose(5)}", 230: None, 231: ""}
    rows = [(k, t, "en", len(t or ""), "mine", "own", "kept", "same", "too") for k, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(table_path(root, "documents"))
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(80)], "doc_id long, quality int, toxic int").write.parquet(table_path(root, "labels"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(table_path(root, "benchmark"))
    return root


def test_stages(spark, folder):
    docs = spark.read.parquet(table_path(folder, "documents"))
    before = {r.doc_id: r for r in docs.collect()}
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.schema == docs.schema
        left[name] = {r.doc_id: r for r in found.collect()}
    clean = {k for k in before if k >= 100 or k % 5}
    assert set(left["toxicity"]) == clean
    assert set(before) - set(left["near copies"]) == {202, 203}
    assert {k for k in before if k not in left["benchmark passages"]} == {221}
    cut = left["repeated passages"]
    assert set(before) - set(cut) == {201, 202}  # nothing but repeats
    assert {k for k, r in cut.items() if r.text != (before[k].text or "")} == {203, 211, 212}
    assert len(cut[211].text.split()) == 40 and cut[211].n_chars == len(cut[211].text)
    for rows in left.values():
        assert all(r[4:] == ("mine", "own", "kept", "same", "too") for r in rows.values())
        assert all(r == before[k] for k, r in rows.items() if r.text == before[k].text)


def test_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    gone = {k for k in range(100) if k % 5 == 0} | {202, 203, 221}
    assert {r.doc_id for r in packed} == {*range(100), 201, 202, 203, 211, 212, 221, 230, 231} - gone
    assert max(r.offset + r.length for r in packed) <= 1024
