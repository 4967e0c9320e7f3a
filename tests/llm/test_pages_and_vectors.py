"""WARC archives and operators on embeddings against brute force, on rows made up for the tests."""

import hashlib

import numpy as np
import pytest

from revalloc.llm import embedding_dedup, neighbours, warc


def test_archives_give_back_every_page(spark):
    long = "<p>é</p>" * 9000
    html = [None, "", "short", "short", long, long, long + "x", "y" * 999, "y" * 999, "z" * 1000, "z" * 1000]
    pages = spark.createDataFrame(
        [(i, None if i == 2 else f"http://a/{i}\r\n", h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, payload int")
    found = {int(r.record_id.split(":")[2]): r for r in warc.read_payloads(warc.write_archives(pages, segment_bytes=5000)).collect()}
    revisits = {4: 5, 9: 10}
    for i, h in enumerate(html):
        raw, r = (h or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert r.record_type == ("revisit" if i in revisits else "response")
        assert r.payload == (None if i in revisits else raw)
        assert i not in revisits or int(r.refers_to.split(":")[2]) == revisits[i]


def test_missing_segments_are_an_error(spark):
    rows = [("a:1", "response", None, None, None, 1, "a:1", None, b"ab"), ("a:1:3", "continuation", None, None, None, 3, "a:1", 4, b"cd")]
    records = spark.createDataFrame(rows, warc.RECORDS)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match="incomplete segments"):
        patch.setattr(warc, "read_records", lambda archives: archives)
        warc.read_payloads(records).collect()


def test_chunk_extensions_and_short_chunks():
    assert warc.dechunked(b"3;x=1\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.dechunked(b"5\r\nabc\r\n0\r\n\r\n")


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(700, 24))
    close = np.repeat(base[:5], 30, axis=0) + 0.03 * rng.normal(size=(150, 24))
    rows = [v.astype(np.float32).tolist() for v in (*base, *close, *base[:9], *base[:3])]
    rows += [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], []]
    return rows, spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")


def cosines(rows):
    x = np.array([r if r and len(r) == 24 and None not in r else [0.0] * 24 for r in rows], float)
    x[~np.isfinite(x).all(axis=1)] = 0
    norm = np.linalg.norm(x, axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.nan_to_num(x @ x.T / np.outer(norm, norm), nan=-2.0)


def test_near_duplicate_vectors_equal_all_pairs_compared(vectors):
    rows, table = vectors
    linked = cosines(rows) >= embedding_dedup.MIN_COSINE
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    while True:
        new = np.array([min([group[i], *group[np.flatnonzero(linked[i])]]) for i in range(len(rows))])
        if (new == group).all():
            break
        group = new
    found = sorted(embedding_dedup.near_duplicate_vectors(table).collect())
    assert [r.component_id for r in found] == group.tolist()
    assert [r.n_links for r in found] == linked.sum(axis=1).tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_nearest_neighbours_find_nine_in_ten(vectors):
    rows, table = vectors
    score = cosines(rows)
    np.fill_diagonal(score, -3)
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0")).collect():
        found.setdefault(r.query_id, []).append(r)
    hits = []
    for q, best in found.items():
        best.sort(key=lambda r: r.rank)
        assert all(abs(r.score - score[q, r.vec_id]) < 1e-9 for r in best)
        assert best == sorted(best, key=lambda r: (-r.score, r.vec_id))
        if len(rows[q]) == 24:
            hits += [r.score >= np.sort(score[q])[-5] - 1e-9 for r in best]
    assert np.mean(hits) >= 0.9
