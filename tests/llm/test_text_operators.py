"""The text operators against plain versions of what they compute, on small invented texts."""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from supplyscope.llm import (
    decontamination,
    fertility,
    html_template,
    language,
    ngram_join,
    packing,
    substring_dedup,
    token_counts,
    token_files,
    toxicity,
)
from supplyscope.llm.encoding import Encoder, tokenizer_json

DOCS = "doc_id long, text string, lang string, nodes string"
WORDS = "the river ran past old stone mills while children threw bread to grey ducks and nobody counted hours été größer niño".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) * (rng.random() < 0.5) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, shared passages, odd white space, nulls and repeated rows; all made up."""
    base, passage = prose(1, 120), prose(2, 90)
    near = base.split()
    near[60] = "changed"
    rows = [base, base, " ".join(near), f"{prose(3, 40)} {passage} {prose(4, 30)}", f"{passage}\n{prose(5, 20)}", passage * 2]
    rows += [None, "", "   ", "one", "One", "two words", "it's  we'll \n\n x\t<|endoftext|> y", "a" * 900, prose(6, 2500), "naïve café ​ 漢字 🙂"]
    found = [(k, text, "en" if k % 2 else None, "clash") for k, text in enumerate(rows)]
    return [*found, found[3], (3, "another text under the same id", "en", None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3)


def same(found, expected) -> None:
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_repeated_passages(documents, texts):
    data = [(i, (t or "").encode()) for i, t, *_ in texts]
    uses = collections.Counter(b[k : k + 400] for _, b in data for k in range(len(b) - 399))
    expected = []
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if uses[b[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        rest = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        expected.append((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(rest).hexdigest()))
    assert any(row[2] for row in expected)
    same(substring_dedup.remove_repeated_passages(documents).drop("kept_text").collect(), expected)


def test_repeated_passages_of_short_words(spark):
    rng = random.Random(5)
    passage = " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") for _ in range(51))
    short = " ".join(prose(8, 50).split())
    rows = [(1, f"{prose(11, 70)} {passage} {prose(12, 30)}"), (2, f"{prose(13, 5)}\n{passage.replace(' ', '  ')}\n{prose(14, 90)}"), (3, passage)]
    rows += [(4, f"{prose(15, 60)} x {short} y"), (5, f"z {short} {prose(16, 60)}"), (6, " "), (7, None)]
    documents = spark.createDataFrame([(k, t, len(t or "")) for k, t in rows], "doc_id long, text string, n_chars int").repartition(3)
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, documents, "").collect()}
    assert len(passage) < 256
    assert found == {1: f"{prose(11, 70)} {prose(12, 30)}", 2: f"{prose(13, 5)}\n{prose(14, 90)}", 4: rows[3][1], 5: rows[4][1], 6: " ", 7: ""}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_similar_groups(documents, texts, width, percent):
    sets = []
    for _, text, *_ in texts:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(texts[k][0] for k in range(len(texts)) if group[k] == g) for g in group}
    expected = [(t[0], len(s), least[g]) for t, s, g in zip(texts, sets, group, strict=True)]
    same(ngram_join.similar_groups(documents, width, percent).drop("text_key").collect(), expected)


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_benchmark_passages(spark, documents, texts, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", part_bytes)
    documents = documents.withColumnRenamed("nodes", "parts")
    items = [(1, " ".join(prose(1, 120).split()[20:45]).upper()), (2, "two, words!"), (3, None), (4, "--"), (5, prose(9, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda text: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = collections.defaultdict(set)
    for item, text in items:
        found = words(text)
        for k in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[k : k + 10])].add(item)
    expected = []
    for doc, text, *_ in texts:
        own, hit, names = words(text), set(), set()
        for window, who in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= who
        digest = hashlib.sha256(",".join(sorted(map(str, names))).encode()).hexdigest()
        expected.append((doc, len(own), len(hit), len(names), digest, bool(hit)))
    found = decontamination.find_benchmark_passages(documents, benchmark, keep=documents.columns)
    same(found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect(), expected)
    row = found.where("doc_id = 11").first()
    assert [row.text[s.start : s.stop] for s in row.spans] == ["two words"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(texts, name):
    library = Tokenizer.from_str(tokenizer_json(name))
    plain = [t or "" for _, t, *_ in texts]
    expected = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in plain]
    assert list(Encoder(tokenizer_json(name)).encode(plain)) == expected


def test_token_files(spark, documents, texts, tmp_path):
    content, path = tokenizer_json("word_bpe_49k.json"), str(tmp_path / "ids")
    token_files.write_token_files(documents, path, content, end_id=2)
    library = Tokenizer.from_str(content)
    ids = {(i, t): [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in texts}
    found = sorted(token_files.stored_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(t[0] for t in texts)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    same([(r.doc_id, r.ids_crc32) for r in found], [(i, zlib.crc32(np.array(ids[i, t], "<u4").tobytes())) for i, t, *_ in texts])
    assert [r.ids for r in token_files.read_token_files(spark, path, [9]).collect()] == [ids[9, "one"]]


def test_token_counts_at_every_prefix(documents, texts):
    content = tokenizer_json("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    same(
        [r[:4] for r in token_counts.token_counts(documents, content, limit=100).collect()],
        [(i, len((t or "").encode()), count(t or ""), count(t or "") > 100) for i, t, *_ in texts],
    )
    table = token_counts.PrefixCounts(content)
    for text in ("it's", "we'll go.", "a\n\n\nb", "größer漢字", "unbelievable1234", "x <|endoftext|>"):
        for budget in range(6):
            fits = [k for k in range(len(text) + 1) if count(text[:k]) <= budget]
            assert table.table(text).longest_within(budget) == max(fits), (text, budget)


def test_packing_is_whole_and_tight(documents):
    found = packing.pack_documents(documents, tokenizer_json("byte_bpe_50k.json"), end_id=2, capacity=64).collect()
    places = collections.defaultdict(list)
    for row in found:
        places[row.sequence_id].append((row.offset, row.length))
    for runs in places.values():
        runs.sort()
        assert [offset for offset, _ in runs] == np.cumsum([0, *(n for _, n in runs)])[:-1].tolist()
        assert sum(n for _, n in runs) <= 64
    assert len(places) <= -(-sum(r.length for r in found) // 64) + 1


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>'</p>'</script></head><body><nav>Menu</nav><div class='cookie-notice'>OK?</div>{}"
        "<div id=comments><p>First!</p></div><footer>&copy; us</footer></body></html>"
    )
    marked = page.format("<article><h1>A &amp; B</h1><p>one\n two<b>th</b>ree<br>four</p><form>Join</form></article>")
    plain = [page.format(f"<div class=top>Daily News</div><div class=story><p>Story {k} {prose(k, 20)}</p></div>") for k in range(4)]
    rows = [(0, None, None), (1, "http://a.example/1", marked), (2, "http://a.example/2", ""), *((10 + k, f"http://b.example/{k}", p) for k, p in enumerate(plain))]
    found = {r.page_id: r.text for r in html_template.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {0: "", 1: "A & B one twothree four", 2: ""} | {10 + k: f"Story {k} {prose(k, 20)}" for k in range(4)}
    assert found == expected


def test_names_of_wrappers_do_not_hide_articles():
    pages = {
        '<div class="has-sidebar"><article><p>Story</p></article><div class="sidebar">Links</div></div>': "Story",
        '<main class="content-sidebar-wrap"><article>Story</article><aside>Links</aside></main>': "Story",
        '<article class="post comments-open">Story<section id="search-algorithm"> and more</section></article><div class="comments-area">First!</div>': "Story and more",
        '<div class="site-footer">Us</div><div id="content"><p>Story</p></div><ul class="related posts">More</ul>': "Story",
        '<div class="widget"><article>Story</article></div>': "Story",
        '<div class="cookie-notice">OK?</div><div class="newsletter">Join</div>': "",
    }
    assert {page: html_template.main_text(f"<html><body>{page}</body></html>") for page in pages} == pages


def test_template_text_is_on_most_pages(spark):
    story = "<html><body><div class=top>Daily News</div><div class=story><h1>Title {0}</h1><p>{1}</p></div></body></html>"
    inside = "<html><body><main><div class=box>Read our paper every day</div><p>{1}</p></main></body></html>"
    rows = [(k, f"http://c.example/{k}", story.format(max(k, 2), prose(max(k, 2), 20))) for k in range(7)]
    # The same article with one more line, as for printing.
    rows.append((7, "http://c.example/print", story.format(2, f"{prose(2, 20)}</p><p>Printed page")))
    rows += [(10 + k, f"http://d.example/{k}", inside.format(k, prose(k, 20))) for k in range(4)]
    found = {r.page_id: r.text for r in html_template.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {k: f"Title {max(k, 2)} {prose(max(k, 2), 20)}" for k in range(7)} | {7: f"Title 2 {prose(2, 20)} Printed page"}
    assert found == expected | {10 + k: prose(k, 20) for k in range(4)}


def test_severity_grows_with_insults(spark):
    # Made-up insults, so that no real ones are needed.
    rng = random.Random(0)
    rows = [(k, prose(k, 40) + (" " + " ".join(rng.sample(["grobnik", "zumpf", "wretchel", "dolk"], 1 + k % 4)) if k % 5 == 0 else "")) for k in range(300)]
    documents = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)] + [(201, None)], "doc_id long, toxic int")
    rated = {r.doc_id: r for r in toxicity.rate_toxicity(documents, labels).collect()}
    assert len(rated) == 302
    assert all(rated[k].toxic == (k % 5 == 0) for k in range(302) if k != 300)
    severe, mild = ([rated[k].severity for k in range(200, 300, 5) if 1 + k % 4 in n] for n in ((3, 4), (1,)))
    assert np.mean(severe) > np.mean(mild)
    assert not toxicity.rate_toxicity(documents, labels.limit(0)).where("toxic").count()


def test_languages_held_out(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.identify_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.93
    odd = spark.createDataFrame([(1, None, None), (2, "123 !", "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identify_languages(odd).collect()} == {"und"}


def test_no_language_is_lost_to_copies(spark):
    # Made-up texts: one language has a single text, copied a thousand times.
    only, rows = "žluťoučký kůň úpěl ďábelské ódy " * 60, [(k, prose(k, 60), "xx") for k in range(400)]
    late = [(5000 + k, "palavras soltas " * 120 + f"{k} numa história comprida sobre gaivotas", "yy") for k in range(3)]
    documents = spark.createDataFrame([*rows, *((1000 + k, only, "cs") for k in range(1000)), *late], "doc_id long, text string, lang string")
    learnt = language.learn_dictionaries(documents)
    assert list(learnt) == ["xx", "yy", "cs"] and language.learn_dictionaries(documents) == learnt
    found = language.identify_languages(documents).where("doc_id >= 1000 and doc_id < 2000")
    assert {r.lang_pred for r in found.collect()} == {"cs"}


def test_fertility_rules(spark, documents):
    rows = [(k, prose(k, 60), "en") for k in range(120)] + [(500, " ".join(f"{w}$$$" for w in ["ab"] * 5 + prose(7, 50).split()), "en")]
    found = {r.doc_id: r for r in fertility.fertility_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), fertility.read_model("piece_bpe_32k.model")).collect()}
    assert all(found[k].kept for k in range(120)) and not found[500].kept and found[500].n_symbols == 165
    odd = fertility.fertility_rules(documents, fertility.read_model("piece_bpe_32k.model")).collect()
    assert len(odd) == 18 and all(r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words) for r in odd)


def test_fertility_judges_rare_lengths(spark):
    # The long text is made up: random bytes in base64, as left over from an attachment.
    blob = base64.b64encode(random.Random(3).randbytes(30000)).decode()
    rows = [(k, prose(k, 60), "en") for k in range(120)] + [(500, "\n".join(blob[k : k + 76] for k in range(0, len(blob), 76)), "en")]
    found = fertility.fertility_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), fertility.read_model("piece_bpe_32k.model"))
    assert [(r.doc_id, r.base_failed) for r in found.where("not kept").collect()] == [(500, False)]


def test_fertility_judges_rare_languages(spark):
    # Made up: a language of twenty texts, one of them base64, beside a common one with other usual values.
    blob = base64.b64encode(random.Random(4).randbytes(3000)).decode()
    rows = [(k, prose(k, 60 + k % 300), "en") for k in range(200)]
    rows += [(1000 + k, " ".join(f"{w}{w[::-1]}" for w in re.findall("[a-zé-ü]+", prose(1000 + k, 60 + 20 * k))), "xx") for k in range(19)]
    rows.append((2000, "\n".join(blob[k : k + 76] for k in range(0, len(blob), 76)), "xx"))
    found = fertility.fertility_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), fertility.read_model("piece_bpe_32k.model"))
    assert [(r.doc_id, r.base_failed) for r in found.where("not kept").collect()] == [(2000, False)]


def test_all_marking_words_make_a_text_severe(spark):
    # Made-up insults: three for each toxic text, which share them with two others only.
    toxic = [(f"{prose(k, 10)} zumpf{k // 3} grob{k // 3} dolk{k // 3}", 1) for k in range(1200)]
    labelled = spark.createDataFrame([*toxic, *((prose(k, 10), 0) for k in range(1200)), (None, 1), ("", 0)], "text string, toxic int")
    grades = {tuple(r) for r in toxicity.grade_texts(labelled).groupBy("grade").count().collect()}
    assert grades == {(0, 1201), (1, 1), (2, 1200)}


def test_token_totals_come_from_the_prefix_counts(monkeypatch):
    """Made-up text: white space, contractions, long words and special strings."""
    from tokenizers import Tokenizer

    from supplyscope.llm.encoding import tokenizer_json
    from supplyscope.llm.token_counts import PrefixCounts

    content = tokenizer_json("byte_bpe_50k.json")
    counts, library = PrefixCounts(content), Tokenizer.from_str(content)
    asked = []
    piece = counts._piece
    monkeypatch.setattr(counts, "_piece", lambda text: asked.append(text) or piece(text))
    for text in ["", "It's  one\n\n two", "Überläufer 12345 ???", " " * 300 + "x", "abc" * 4000, "one <|endoftext|> two"]:
        assert counts.table(text).counts[-1] == len(library.encode(text, add_special_tokens=False).ids)
    assert {"It", "'s", " one", "abc" * 4000} <= set(asked)
