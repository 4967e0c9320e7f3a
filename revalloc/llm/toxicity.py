"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist per document only. Word forms and word beginnings that are far more
frequent in toxic documents give a word a level of evidence; words with evidence in
toxic documents are the labelled tokens on which the field learns how much each level
tells and how toxic words follow each other. Forward and backward passes give every
such token's marginal, and a logistic model turns a document's marginals into a score.

Words without evidence all look alike to the field, so a run of them is one power of
one matrix, and a pass takes a step per word with evidence, not per word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revalloc.llm.pieces import PieceTable

# Labelled documents of each class to learn from, and characters of the longest one, at most.
FIT_DOCUMENTS = 4000
FIT_CHARACTERS = 10_000
# Of them, those that the field's weights are fitted on.
FIELD_DOCUMENTS = 600
# Log odds from which on a form is evidence, by level.
LEVELS = (2.5, 3.5, 4.5)
MIN_DOCUMENTS = 4
# Texts times the characters of the longest one that are scored at a time.
SCORED_CHARACTERS = 4_000_000
# Distinct words that a task keeps between batches.
KEPT_WORDS = 100_000
# What str.split() takes for a word.
WORD = re.compile(r"\S+")
EDGES = ".,;:!?\"'()[]{}<>*#%&|-"


class Model(NamedTuple):
    """evidence: levels of word forms; field: weights of levels 0.. and of the steps 0-1, 1-0, 1-1; score: logistic weights."""

    evidence: dict[str, int]
    field: np.ndarray
    score: np.ndarray


def forms(word: str) -> list[str]:
    """What a word is known by: itself, marked as whole, and its beginnings."""
    return ["=" + word, *(word[:n] for n in range(4, min(len(word), 9) + 1))]


def find_evidence(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """Levels of the forms that are more frequent in toxic documents."""
    seen = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        words = {w.strip(EDGES) for w in text.lower().split()}
        seen[int(label)].update({f for w in words for f in forms(w)})
    clean, bad = (np.log(n + 1) for n in (len(toxic) - toxic.sum(), toxic.sum()))
    odds = {f: np.log(n + 0.5) - bad - np.log(seen[0][f] + 1) + clean for f, n in seen[1].items() if n >= MIN_DOCUMENTS}
    return {f: int(np.searchsorted(LEVELS, x, "right")) for f, x in odds.items() if x >= LEVELS[0]}


class Words(NamedTuple):
    """Words with evidence, one row per text: place and level (0 fills up), words between them, and words in all."""

    place: np.ndarray
    level: np.ndarray
    gap: np.ndarray
    rest: np.ndarray
    total: np.ndarray


class Reader:
    """Finds the words with evidence in texts; looks at each distinct word once."""

    def __init__(self, evidence: dict[str, int]):
        get = evidence.get
        self.table = PieceTable(
            lambda words: ([max(get(f, 0) for f in forms(w.strip(EDGES))) for w in words], np.ones(len(words), np.int64)),
            KEPT_WORDS,
        )

    def __call__(self, texts: list[str]) -> Words:
        levels, edges = self.table([t.lower().split() for t in texts])
        at, total = np.flatnonzero(levels), np.diff(edges)
        text = np.searchsorted(edges, at, "right") - 1
        count = np.bincount(text, minlength=len(texts))
        turn = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        place, level = (np.zeros((len(texts), count.max(initial=0)), np.int64) for _ in range(2))
        place[text, turn], level[text, turn] = at - edges[text], levels[at]
        gap = place - np.c_[np.full(len(texts), -1), place[:, :-1]][:, : place.shape[1]] - 1
        last = np.where(count > 0, place.max(axis=1, initial=0), -1)
        return Words(place, level, gap, total - last - 1, total)


def marginals(field: np.ndarray, words: Words, total_only: bool = False) -> tuple[np.ndarray | None, np.ndarray]:
    """Probability of toxic for every word with evidence, and the log weight of all labellings of each text.

    With ``total_only`` the backward pass is left out, and the first result is None.
    """
    weight, (enter, leave, stay) = np.exp(field[:-3]), np.exp(field[-3:])
    step = np.array([[1.0, enter], [leave, stay]])
    values, left = np.linalg.eig(step * [1.0, weight[0]])
    order = np.argsort(-values)
    left = left[:, order]
    right, ratio, log_value = np.linalg.inv(left), values[order[1]] / values[order[0]], np.log(values[order[0]])
    stays, fades = (np.outer(left[:, i], right[i]) for i in (0, 1))

    # n words without evidence, up to the factor exp(n log_value).
    def skip(state, n):
        return state @ stays + (ratio ** n.astype(float))[:, None] * (state @ fades)

    def back(state, n):
        return state @ stays.T + (ratio ** n.astype(float))[:, None] * (state @ fades.T)

    emit = np.stack([np.ones(words.level.shape), weight[words.level]], axis=-1)
    real = words.level > 0
    state, log_all = np.tile([1.0, 0.0], (len(real), 1)), np.zeros(len(real))
    forward = np.zeros((*real.shape, 2))
    for t in range(real.shape[1]):
        i = np.flatnonzero(real[:, t])
        now = skip(state[i], words.gap[i, t]) @ step * emit[i, t]
        size = now.sum(axis=1)
        state[i] = forward[i, t] = now / size[:, None]
        log_all[i] += np.log(size) + words.gap[i, t] * log_value
    log_all += np.log(skip(state, words.rest).sum(axis=1)) + words.rest * log_value
    if total_only:
        return None, log_all
    state = back(np.ones((len(real), 2)), words.rest)
    toxic = np.zeros(real.shape)
    for t in reversed(range(real.shape[1])):
        i = np.flatnonzero(real[:, t])
        both = forward[i, t] * state[i]
        toxic[i, t] = both[:, 1] / both.sum(axis=1)
        before = back((emit[i, t] * state[i]) @ step.T, words.gap[i, t])
        state[i] = before / before.sum(axis=1, keepdims=True)
    return toxic, log_all


def fit_field(words: Words, toxic: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights under which the labelled words are likeliest; those with evidence in toxic texts are labelled 1."""
    one = (words.level > 0) & toxic[:, None]
    levels = np.bincount(words.level[one], minlength=len(LEVELS) + 1)
    joined = (one[:, 1:] & (words.gap[:, 1:] == 0)).sum()
    open_end = (one.any(axis=1) & (words.rest == 0)).sum()
    counts = np.r_[levels, one.sum() - joined, one.sum() - joined - open_end, joined].astype(float)

    def loss(field):
        return (marginals(field, words, total_only=True)[1].sum() - counts @ field) / len(toxic) + 0.001 * (field**2).sum()

    field = np.r_[-4.0, np.zeros(len(LEVELS)), -2.0, 0.0, 0.0]
    mean, square, small = 0.0, 0.0, 1e-4
    for n in range(1, steps + 1):
        now = loss(field)
        slope = np.array([(loss(field + small * e) - now) / small for e in np.eye(len(field))])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        field = field - 0.2 * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-9)
    return field


def _summary(toxic: np.ndarray, words: Words) -> np.ndarray:
    """What the logistic model sees of a text."""
    sure = np.minimum(toxic, 1 - 1e-6)
    some = -np.log1p(-sure).sum(axis=1)
    return np.c_[np.ones(len(toxic)), np.log1p(some), toxic.max(axis=1, initial=0), np.log1p(toxic.sum(axis=1)), np.log1p(100 * toxic.sum(axis=1) / (words.total + 20))]


def fit_model(texts: list[str], toxic: np.ndarray) -> Model:
    """Learn evidence on every other text, and field and score on those between."""
    evidence = find_evidence(texts[::2], toxic[::2])
    texts, toxic = texts[1::2], toxic[1::2]
    if not evidence or toxic.all() or not toxic.any():
        share = (toxic.sum() + 1) / (len(toxic) + 20)
        return Model({}, np.r_[-4.0, np.zeros(len(LEVELS)), -2.0, 0.0, 0.0], np.r_[np.log(share / (1 - share)), np.zeros(4)])
    read = Reader(evidence)
    field = fit_field(read(texts[:FIELD_DOCUMENTS]), toxic[:FIELD_DOCUMENTS])
    words = read(texts)
    seen = _summary(marginals(field, words)[0], words)
    score = np.zeros(seen.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-seen @ score))
        slope = seen.T @ (p - toxic) + 0.1 * score
        score -= np.linalg.solve((seen * (p * (1 - p))[:, None]).T @ seen + 0.1 * np.eye(len(score)), slope)
    return Model(evidence, field, score)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """At most FIT_DOCUMENTS texts of each class, those with the smallest hashes of doc_id.

    Of several texts with one doc_id, the smallest counts.
    """
    short = docs.select("doc_id", "text").where(F.length("text") <= FIT_CHARACTERS)
    known = short.select("doc_id").join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [known.where(F.col("toxic") == t).distinct().orderBy(*order).limit(FIT_DOCUMENTS) for t in (0, 1)]
    # Only ids are sorted; the texts of the few chosen ones follow without a shuffle.
    texts = short.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").groupBy("doc_id", "toxic")
    rows = texts.agg(F.min("text").alias("text")).orderBy("toxic", *order).toPandas()
    rows = rows.sample(frac=1.0, random_state=0)
    return rows["text"].tolist(), rows["toxic"].to_numpy() == 1


def _of_like_length(texts: list[str]) -> Iterator[list[int]]:
    """Numbers of the texts from short to long, in parts, so that one long text doesn't widen the rows of all others."""
    part = []
    for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if part and (len(part) + 1) * len(texts[i]) > SCORED_CHARACTERS:
            yield part
            part = []
        part.append(i)
    if part:
        yield part


class Scorer:
    """Scores lists of texts with a model."""

    def __init__(self, model: Model):
        self.model, self.read = model, Reader(model.evidence)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
        """Each text's score, and its toxic words as spans of characters."""
        texts = [t or "" for t in texts]
        scores, spans = np.empty(len(texts)), [[] for _ in texts]
        for rows in _of_like_length(texts):
            scores[rows], found = self._score([texts[i] for i in rows])
            for i, s in zip(rows, found, strict=True):
                spans[i] = s
        return scores, spans

    def _score(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
        words = self.read(texts)
        toxic, _ = marginals(self.model.field, words)
        spans = [[] for _ in texts]
        for t in np.flatnonzero((toxic >= 0.5).any(axis=1)):
            found = set(words.place[t][toxic[t] >= 0.5].tolist())
            spans[t] = [{"start": m.start(), "end": m.end()} for n, m in enumerate(WORD.finditer(texts[t])) if n in found]
        return 1 / (1 + np.exp(-_summary(toxic, words) @ self.model.score)), spans


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for batch in batches for i in range(0, len(batch), rows))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, score, and the toxic words as spans (start, end) of characters.

    The score is the probability that the document is labelled toxic; only its text
    counts. A null or empty text has the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in _parts(batches):
            score, spans = scorer(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, spans array<struct<start: int, end: int>>")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose score is below the threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in _parts(batches):
            yield batch.filter(pa.array(scorer(batch["text"].to_pylist())[0] < threshold))

    return docs.mapInArrow(run, docs.schema)
