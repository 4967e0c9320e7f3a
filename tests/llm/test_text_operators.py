"""Operators on documents against brute force. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from revalloc.llm import byte_bpe, mixing, numbering, queries, repeats, sharding, simhash, token_files, toxicity
from revalloc.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string"
RNG = random.Random(7)
WORDS = ["".join(RNG.choices("abcdeéß", k=RNG.randint(1, 9))) for _ in range(300)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    passage, base = prose(120), prose(200)
    near = [base.replace(w, "zz", 1) for w in base.split()[:6]]
    return [None, "", " \n", "a", "İt's, 'S … ½", "a" * 3000, base, base, *near, passage, prose(50) + passage + prose(60),
            passage[40:] + prose(30), "x" + passage * 2, prose(3000), *(prose(RNG.randint(1, 300)) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3 * (i % 2)}", None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeats_equal_every_window_compared(docs, texts):
    raw, length = [(t or "").encode() for t in texts], 400
    count = {}
    for r in raw:
        for i in range(len(r) - length + 1):
            count[r[i : i + length]] = count.get(r[i : i + length], 0) + 1
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, r in enumerate(raw):
        gone = np.zeros(len(r), bool)
        for s in range(len(r) - length + 1):
            if count[r[s : s + length]] > 1:
                gone[s : s + length] = True
        assert found[i].kept == bytes(np.frombuffer(r, np.uint8)[~gone]), i


def test_repeats_of_a_hot_anchor_are_found_across_cells(docs, texts, monkeypatch):
    whole = {r.doc_id: r.kept for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "CELL_CONTEXTS", 2)
    assert {r.doc_id: r.kept for r in repeats.remove_repeats(docs).collect()} == whole


def without_repeated_wording(texts, words=51):
    """Every window of so many words compared with every other."""
    places, count = [], {}
    for t in texts:
        edges = [m.span() for m in re.finditer(r"\S+", t or "")]
        places.append([(a, b) for (a, _), (_, b) in zip(edges, edges[words - 1 :], strict=False)])
        for a, b in places[-1]:
            count[t[a:b]] = count.get(t[a:b], 0) + 1
    gone = [{i for a, b in at if count[t[a:b]] > 1 for i in range(a, b)} for t, at in zip(texts, places, strict=True)]
    return [t and "".join(c for i, c in enumerate(t) if i not in g) for t, g in zip(texts, gone, strict=True)]


def test_passages_of_over_50_words_are_cut_however_short(spark, texts, monkeypatch):
    letters, fifty = " ".join(RNG.choices("abcdefgh", k=51)), " ".join(RNG.choices(WORDS, k=50))
    spaced = "\u00a0".join(RNG.choices(WORDS, k=60))
    made_up = [*texts, letters, prose(80) + " " + letters + "\n" + prose(70), prose(9) + " " + fifty + " x", fifty + " y " + prose(9),
               spaced + " é " + prose(20), prose(20) + " ß " + spaced, "na " * 52]
    docs = spark.createDataFrame([(i, t, None, None, -1, None) for i, t in enumerate(made_up)], SCHEMA).repartition(3)
    expected = without_repeated_wording(made_up)
    assert expected[len(texts)] == "" and expected[len(texts) + 2] == made_up[len(texts) + 2]
    for strip in (repeats.STRIP_WORDS, 70):
        monkeypatch.setattr(repeats, "STRIP_WORDS", strip)
        found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
        assert [found[i].text for i in range(len(made_up))] == expected
    assert all(r.n_chars == (-1 if r.text == made_up[i] else len(r.text)) for i, r in found.items())


def test_wordings_are_compared_as_sorted_suffixes():
    # Made-up words; the first two contexts share three words before the anchor "x y" and two after it.
    contexts = ["a b c x y d e f", "q b c x y d e g", "q  b c x y z", "b c x ye d e f"]
    rows = pd.DataFrame({"cell": 1, "gram": 7, "whole": range(4), "before": [3, 3, 3, 2], "context": [c.encode() for c in contexts]})
    found = repeats.compare_wordings(rows, 5, 2)
    assert found[["whole", "start", "end"]].to_numpy().tolist() == [[0, 2, 13], [1, 2, 13]]


def test_simhash_groups_equal_all_pairs_compared(docs, texts):
    prints = [simhash.fingerprint(simhash.shingle_hashes(t)) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= simhash.MAX_BITS:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in range(len(texts))}


def test_byte_bpe_equals_tiktoken_and_decodes(docs, texts):
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.ByteBpe(ranks).ranks, special_tokens={})
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect():
        assert r.ids == known.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "").encode()


def test_token_files_give_back_the_library_ids(docs, texts):
    with open(queries.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    files = token_files.write_token_files(docs, definition, 2)
    rows = sorted(token_files.read_token_files(files).collect())
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in rows] == ids
    assert [r.start for r in rows] == np.cumsum([0, *map(len, ids[:-1])]).tolist()
    first = files.orderBy("start").first()
    assert token_files.read_document(first.path, 3).tolist() == ids[3]


def test_shards_move_only_into_the_new_one(docs, texts):
    tree = sharding.even_tree(8)
    placed = sharding.assign_shards(docs, tree, sharding.grown(tree))
    rows = numbering.number_within(placed, "shard", placed["doc_id"], ["doc_id"], "slot").collect()
    assert all(r.next_shard in (r.shard, 8) for r in rows)
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in rows)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_a_changed_weight_moves_rows_only_through_its_subtree(spark):
    tree = sharding.even_tree(8)
    heavier = [n._replace(weight=2.0) if n.shard == 5 else n for n in tree]
    keys = spark.range(4000)
    rows = keys.select(sharding.place(keys["id"], tree).alias("a"), sharding.place(keys["id"], heavier).alias("b")).collect()
    region = {n.shard: n.region for n in tree}
    assert all(region[r.b] == region[5] for r in rows if r.a != r.b)
    assert abs(sum(r.b == 5 for r in rows) / 4000 - 2 / 9) < 0.03


def test_the_fair_cycle_stays_within_one_block(spark):
    targets = spark.createDataFrame([("a", 50.0), ("b", 3.0), (None, 1.0), ("c", 21.5), ("d", 1.0)], "source string, weight double")
    slots = sorted(mixing.fair_cycle(mixing.cycle_shares(targets, 200)).collect(), key=lambda r: r.slot)
    assert [r.slot for r in slots] == list(range(200))
    for source in {r.source for r in slots}:
        share = next(r.share for r in slots if r.source == source)
        given = np.cumsum([r.source == source for r in slots])
        assert np.abs(given - share / 200 * np.arange(1, 201)).max() < 1


def test_mixing_keeps_every_document_once(docs):
    rows = mixing.mix_sources(docs, block=2).select("row.*", "position").drop("slot").collect()
    assert sorted(r.doc_id for r in rows) == list(range(docs.count()))
    assert len({r.position for r in rows}) == len(rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_come_whole(spark, docs, texts, tmp_path):
    docs.drop("slot").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.mixed_documents(spark, str(tmp_path))
    assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars", "slot", "position"]
    assert {r.doc_id: r.text for r in rows.collect()} == dict(enumerate(texts))


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults among made-up prose.
    bad = ["blorgface", "snirkhead", "drabnitz"]
    def made(toxic):
        words = prose(80).split()
        for _ in range(4 * toxic):
            words.insert(RNG.randrange(len(words)), RNG.choice(bad))
        return " ".join(words)
    labels = np.arange(600) % 3 == 0
    every = [made(t) for t in labels]
    model = toxicity.fit_model(every[:400], labels[:400])
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*every[400:], None, ""])], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(rows, model).collect()}
    assert np.mean([(found[i].score >= 0.5) == labels[400 + i] for i in range(200)]) > 0.97
    assert {every[400 + i][s.start : s.end] for i in range(200) for s in found[i].spans} == set(bad)
    assert found[200].score == found[201].score < 0.5


@pytest.mark.parametrize("run", [repeats.remove_repeats, repeats.cut_repeated_wording, simhash.near_duplicates])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_digests_cover_whole_texts(docs, texts):
    rows = queries.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    assert all(r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)


def test_tokens_keep_the_order_of_the_mix(spark, docs, texts):
    plain = docs.drop("slot").union(docs.drop("slot").where("doc_id = 20"))
    expected = sorted((r.position, r.row.doc_id) for r in mixing.mix_sources(plain).collect())
    mixed = materialize(corpus_pipeline.interleave_sources(spark, plain, ""))
    rows = corpus_pipeline.tokenize(spark, mixed.repartition(5), "").collect()
    assert sorted((r.position, r.doc_id) for r in rows) == expected
    assert all(r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)
