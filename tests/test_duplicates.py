"""Similar supplier names against a comparison of all pairs, on made-up misspellings."""

import random
import re

from supplyscope.operators.duplicates import duplicate_supplier_candidates
from tests.tables import make
from tests.test_plans import plan_text


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(suppliers):
    def plain(x):
        return re.sub(" +", " ", x.lower()).strip(" ")

    known = {s["supplier_id"]: (s["name"], plain(s["name"]), plain(s["category"]), plain(s["country"])) for s in suppliers if s["name"] is not None}
    found = set()
    for i, (name, n, *place) in known.items():
        near = sorted((distance(n, m), j) for j, (_, m, *other) in known.items() if i != j and place == other and abs(len(n) - len(m)) <= 2)
        near = [x for x in near if x[0] <= 2]
        if near:
            found.add((i, name, near[0][1], known[near[0][1]][0], near[0][0], len(near)))
    return found


def misspelt(rng, name):
    letters = list(name)
    for _ in range(rng.randrange(4)):
        k = rng.randrange(len(letters) + 1)
        kind = rng.choice("idr")
        letters[k : k + (kind != "i")] = [] if kind == "d" else [rng.choice("abé ")]
    return "".join(letters)


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    # Lengths on both sides of the one from which names are compared by pieces.
    bases = ["ab", "Acme Ltd", "Müller  Söhne", "x" * 30, *("".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (59, 60, 61, 62, 63, 64, 90, 200))]
    names = [*bases, "", "a", "ABC", " acme  ltd ", None, *(misspelt(rng, rng.choice(bases)) for _ in range(260)), *["Acme Ltd"] * 5]
    suppliers = [dict(supplier_id=f"S{k:03}", name=n, category=rng.choice(["MRO", " mro"]) if k % 9 else "Other", country="IN") for k, n in enumerate(names)]
    found = duplicate_supplier_candidates(make(spark, "suppliers", [*suppliers, suppliers[1]]))
    assert {tuple(r) for r in found.collect()} == all_pairs(suppliers)
    assert found.count() > 150


def test_equal_names_are_not_paired_with_each_other(spark):
    many = spark.range(30_000).selectExpr("concat('S', lpad(id, 6, '0')) supplier_id", "'Same Name' name", "'MRO' category", "'IN' country")
    rows = duplicate_supplier_candidates(many).where("supplier_id < 'S000002'").orderBy("supplier_id").collect()
    assert [(r.match_id, r.edits, r.n_similar) for r in rows] == [("S000001", 0, 29_999), ("S000000", 0, 29_999)]


def test_name_keys_are_never_sent_to_every_executor(spark):
    few = spark.range(9).selectExpr("concat('S', id) supplier_id", "concat('Name ', id) name", "'MRO' category", "'IN' country")
    plan = plan_text(duplicate_supplier_candidates(few))
    joins = [node for node in plan.split("\n\n") if "Join" in node.splitlines()[0] and "_key" in node]
    assert joins and all("SortMergeJoin" in node.splitlines()[0] for node in joins)
