"""Group spelling variants of a corpus's words by search in suffix-rank indexes.

Two words that differ by one letter share the first or the last half of the shorter
one. Words are dealt out by these halves, and each slice of them is indexed twice, as a
delimited text and as its reverse. A search starts at one end of a word, matches that
half exactly, and then extends over the other half with one inserted, deleted or
replaced letter. All the while it holds an interval of suffix ranks: the places in the
vocabulary where what it has read so far stands.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revalloc.llm.slices import sliced, small_batches
from revalloc.session import materialize

# Words are runs of Latin letters.
WORD = re.compile(r"[A-Za-z\u00C0-\u00FF]+")
# Distinct words that a task counts before it passes them on.
COUNTED = 200_000
# Queries that a search holds at a time.
STEP = 4096
END, DELIMITER = "\0", "\1"


def words_of(text: str | None) -> list[str]:
    """The words of a text in order, A to Z lower-cased; none for a null text."""
    # Lower-casing bytes touches nothing but A to Z.
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def word_counts(docs: DataFrame, least_letters: int) -> DataFrame:
    """(word, n) for all words of at least so many letters in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted():
            long = [(w, n) for w, n in seen.items() if len(w) >= least_letters]
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text.as_py()))
            if len(seen) > COUNTED:
                yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SuffixRanks:
    """Suffix ranks of words joined by delimiters, searched from right to left."""

    def __init__(self, words: list[str]):
        text = DELIMITER + DELIMITER.join(words) + DELIMITER + END
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        self.alphabet, codes = np.unique(points, return_inverse=True)
        n = self.size = len(codes)
        rank, step = codes.astype(np.int64), 1
        while True:
            key = rank * (n + 1)
            key[:-step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
            if rank[order[-1]] == n - 1:
                break
            step *= 2
        self.order = order
        # The letter before each suffix, sorted with the suffix's rank: what is before a pair counts the smaller ones.
        self.before = np.sort(codes[order - 1] * (n + 1) + np.arange(n))
        self.starts = np.flatnonzero(codes == 1)

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of what [low, high) holds with one more letter before it."""
        base = code * (self.size + 1)
        return np.searchsorted(self.before, base + low), np.searchsorted(self.before, base + high)

    def one_error(self, words: list[str], exact: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, word) pairs, in parts: indexed words that differ from a query by one letter before its last ``exact`` ones."""
        for i in range(0, len(words), STEP):
            for query, word in self._one_error(words[i : i + STEP], exact[i : i + STEP]):
                yield query + i, word

    def _one_error(self, words: list[str], exact: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        points = np.frombuffer((DELIMITER + DELIMITER.join(words)).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.searchsorted(self.alphabet, points)
        # Letters left to read of a query end at ``at``; a delimiter stands before its first one.
        query = np.arange(len(words))
        at = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        low, high = self.extend(np.ones(len(words), np.int64), np.zeros(len(words), np.int64), np.full(len(words), self.size))
        for step in range(int(exact.max(initial=0))):
            more = exact > step
            low[more], high[more] = self.extend(codes[at[more]], low[more], high[more])
            at = at - more
        letters, wrong = np.arange(2, len(self.alphabet)), []
        while len(query):
            here, left = codes[at], codes[at] != 1
            a, b = self.extend(letters[:, None], low, high)
            letter, q = np.nonzero(b > a)
            a, b, replaced = a[letter, q], b[letter, q], left[q] & (letters[letter] != here[q])
            wrong += [
                (query[q], at[q], a, b),  # one letter more than the query
                (query[q][replaced], at[q][replaced] - 1, a[replaced], b[replaced]),
                (query[left], at[left] - 1, low[left], high[left]),  # one letter less
            ]
            query, at, low, high = query[left], at[left] - 1, low[left], high[left]
            low, high = self.extend(here[left], low, high)
        query, at, low, high = map(np.concatenate, zip(*wrong, strict=True))
        while len(query):
            here = codes[at]
            low, high = self.extend(here, low, high)
            found = high > low
            whole = found & (here == 1)
            # Words are distinct, so one between two delimiters stands in one place.
            yield query[whole], np.searchsorted(self.starts, self.order[low[whole]])
            found &= here != 1
            query, at, low, high = query[found], at[found] - 1, low[found], high[found]


def half_keys(word: str) -> Column:
    """The halves by which a word meets all words that differ from it by one letter.

    Of two such words the shorter one's first half begins both, or its second half ends
    both; a word can be the shorter one, or longer than the other by one letter.
    """
    length = F.length(word)
    firsts = [F.floor(length / 2), F.floor((length - 1) / 2)]
    lasts = [F.ceil(length / 2), F.ceil((length - 1) / 2)]
    return F.array_distinct(F.array(
        *(F.concat(F.lit("^"), F.substring(word, F.lit(1), n.cast("int"))) for n in firsts),
        *(F.concat(F.substring(word, (length - n + 1).cast("int"), n.cast("int")), F.lit("$")) for n in lasts),
    ))


def _near(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a slice's words that differ by one letter, each word as the query."""
    out = []
    for ending, part in rows.groupby(rows["key"].str.endswith("$")):
        part = part.drop_duplicates(["word", "key"])
        known = part.drop_duplicates("word")
        turn = slice(None, None, 1 if ending else -1)
        index = SuffixRanks([w[turn] for w in known["word"]])
        exact = part["key"].str.len().to_numpy() - 1
        word, near, n = part["word"].to_numpy(), known["word"].to_numpy(), known["n"].to_numpy()
        for q, w in index.one_error([w[turn] for w in word], exact):
            out.append(pd.DataFrame({"word": word[q], "near": near[w], "near_n": n[w]}))
    return pd.concat(out).drop_duplicates() if out else pd.DataFrame({"word": [], "near": [], "near_n": []})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of ``vocabulary`` (word, n) that differ by one letter, both ways."""
    keyed = vocabulary.select("word", "n", F.explode(half_keys("word")).alias("key"))
    return (
        sliced(keyed, "key", "word").select("slice", "word", "n", "key")
        .groupBy("slice").applyInPandas(_near, "word string, near string, near_n long").distinct()
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms ends. Each round doubles the way gone."""
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = materialize(links.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Per word: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters of the whole texts, A to Z lower-cased, with at least
    ``least_letters`` letters and ``least_count`` (``n``) occurrences. ``n_near`` counts the
    words that differ by one letter. The most frequent of these (of equally frequent ones
    the first in code-point order) is the word's ``form`` if it occurs at least ``times``
    as often, and ``root`` is where forms lead in the end, the word itself without one.
    Null and empty texts have no words; repeated rows count again.
    """
    with small_batches(docs.sparkSession):
        vocabulary = materialize(word_counts(docs, least_letters).where(F.col("n") >= least_count))
    best = materialize(
        near_words(vocabulary).groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    )
    forms = materialize(
        best.join(vocabulary, "word").where(F.col("form_n") >= F.col("n") * times).select("word", "form", "form_n"))
    return (
        vocabulary.join(best.select("word", "n_near"), "word", "left")
        .join(forms, "word", "left").join(last_forms(forms), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
