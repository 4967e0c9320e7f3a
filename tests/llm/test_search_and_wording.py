"""Spelling variants, lexical search, licences and embedding cases against brute force. All rows are made up for the tests."""

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from revalloc.llm import embedding_dedup, lexical, licenses, mixing, neighbours, slices, spelling

RNG = random.Random(5)
SYLLABLES = ["ba", "Ko", "ri", "né", "stu", "OL", "x1", "ß"]


def made_up(n):
    return " ".join("".join(RNG.choices(SYLLABLES, k=RNG.randint(1, 5))) for _ in range(n))


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("split_rows", [slices.SPLIT_ROWS, 40])
def test_spelling_variants_equal_all_pairs_compared(spark, monkeypatch, split_rows):
    chain = "abcdefgh " * 130 + "abcdefg " * 26 + "abcdeg " * 5
    texts = [None, "", "ÀÀÀÀÀÀ" * 300, chain, chain, *(made_up(400) for _ in range(30))]
    counts = Counter(w.translate({i: i + 32 for i in range(65, 91)}) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    real = spelling.sliced
    monkeypatch.setattr(spelling, "sliced", lambda m, key, row: real(m, key, row, split_rows))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    found = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert found == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert root("abcdeg") == "abcdefgh"
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def scores(texts, query):
    """Every document's score by the formula, one at a time."""
    terms = [Counter(lexical.terms_of(t)) for t in texts]
    n, total = sum(bool(t) for t in terms), sum(map(Counter.total, terms))
    for i, counts in enumerate(terms):
        m, score = 25 + 75 * counts.total() * n // max(total, 1), 0
        for term in lexical.terms_of(query):
            df, tf = sum(term in t for t in terms), counts[term]
            if tf:
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        if score:
            yield -score, i


@pytest.mark.parametrize("limits", [(256, 1024), (2, 3)])
def test_search_equals_scoring_every_document(spark, monkeypatch, limits):
    monkeypatch.setattr(lexical, "PASS_QUERIES", limits[0])
    monkeypatch.setattr(lexical, "BLOCK", limits[1])
    same = made_up(12)
    texts = [None, "", "...", *[same] * 30, same + " " + same, *(made_up(RNG.randint(1, 60)) for _ in range(80)), made_up(3000)]
    queries = [None, "", "nowhere", same, made_up(5), made_up(40), texts[50]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    items = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    found = sorted(tuple(r) for r in lexical.search(docs, items).collect())
    assert found == [(q, r, i, -s) for q, t in enumerate(queries) for r, (s, i) in enumerate(sorted(scores(texts, t))[:10], 1)]
    assert lexical.search(docs.limit(0), items).count() == lexical.search(docs, items.limit(0)).count() == 0


def test_licence_phrases_and_notices(spark):
    notice = licenses.NOTICES[0].text
    changed = notice.replace("free of charge", "wholly free of any charge").replace("merge, ", "")
    texts = [None, "", "License MIT", "The MIT-License, mit\nlicense; MİT License", "GNU general public LICENSE", notice, "x y " * 500 + changed,
             notice[:90], "mit", "MIT license " * 3000, "of the " * 3000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash"), (4, "MIT License", "clash")],
                                 "doc_id long, text string, label string")
    found = licenses.find_licenses(docs).collect()
    at = {r.doc_id: [(s.start, s.label, s.phrase) for s in r.spans] for r in found if r.doc_id != 4}
    assert at[3] == [(1, "mit", True), (3, "mit", True)]
    assert at[5] == [(0, "mit", False)] and [s[1:] for s in at[6]] == [("mit", False)] and 990 < at[6][0][0] < 1010
    assert [s[0] for s in at[9]] == list(range(0, 6000, 2))
    assert not any(at[i] for i in (0, 1, 2, 7, 8, 10))
    assert sorted(([s.label for s in r.spans], r.n_words) for r in found if r.doc_id == 4) == [(["gpl"], 4), (["gpl"], 4), (["mit"], 2)]
    assert all(0 <= r.score <= 1 for r in found) and {r.doc_id: r.n_words for r in found}[0] == 0
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_equally_near_vectors_go_by_id(spark):
    rows = [(0, [1.0] + [0.0] * 40)] + [(i, [1.0] + [float(j == i) for j in range(1, 41)]) for i in range(1, 41)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = table.where("vec_id = 0")
    found = sorted(neighbours.nearest_neighbours(table, asked.union(asked)).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.vec_id) for r in found] == [(i, i) for i in range(1, 6)]


def test_vectors_of_different_length_do_not_link(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0, 0.0]), (3, [1.0, 2.01])], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table).collect()) == [
        (1, 1, 1), (2, 0, 2), (3, 1, 1)]


def test_thousands_of_sources_share_a_cycle(spark):
    targets = spark.range(3000).selectExpr("cast(id as string) as source", "cast(1 + id % 7 as double) as weight")
    begun = time.time()
    slots = sorted((r.slot, r.source, r.share, r.cycle) for r in mixing.fair_cycle(mixing.cycle_shares(targets)).collect())
    assert time.time() - begun < 60
    cycle, given = slots[0][3], Counter()
    assert [s[0] for s in slots] == list(range(cycle))
    for slot, source, share, _ in slots:
        # The source was less than one block behind before, and is less than one block ahead now.
        assert abs(given[source] - share / cycle * slot) < 1
        given[source] += 1
        assert abs(given[source] - share / cycle * (slot + 1)) < 1


def test_repeated_rows_keep_one_whole_text(spark):
    text = made_up(200)
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, made_up(90))], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text == text) for r in kept.collect()) == [(1, True), (3, False)]
