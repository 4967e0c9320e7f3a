"""Find and remove every passage that occurs more than once, to the byte.

A passage is a string of LENGTH bytes. Of the GRAM-byte grams inside it, the one with
the smallest hash is its anchor; equal passages have equal anchors at the same place.
Neighbouring passages that share an anchor form a stretch, so a text has few of them:

1. A stretch that occurs twice whole is repeated whole.
2. Stretches with the same anchor but different surroundings are compared as suffixes:
   they are sorted by what follows the anchor and by what precedes it. Prefix polynomial
   hashes and a binary search give the common extension of two suffixes, so that a
   comparison in the merge sort takes logarithmically many steps. Every match found is
   compared byte by byte; should two hashes have collided, all is done again with others.

Passages may also be counted in words, whatever their bytes. Their anchors are grams of
words, and suffixes are then sorted and compared word by word. Stretches are told apart by
their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revalloc.llm.slices import sliced, small_batches
from revalloc.session import materialize

LENGTH = 400
GRAM = 200
# The same for passages counted in words: 51 are the fewest that exceed 50.
WORDS, GRAM_WORDS = 51, 20
# Bytes of text hashed at a time; longer texts are cut into overlapping strips.
STRIP_BYTES = 1 << 20
# Passages of words hashed at a time.
STRIP_WORDS = 100_000
# Contexts of one anchor that meet as many others in a task, and contexts that a task sorts at a time.
CELL_CONTEXTS, SLICE_CONTEXTS = 2000, 4000
_MIX = np.uint64(0xBF58476D1CE4E5B9)
# Whether a character is white space; the last entry stands for all characters beyond.
_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])


@lru_cache(maxsize=2)
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    base = (0x9E3779B97F4A7C15 + 2 * seed) % 2**64
    return tuple(
        np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in (base, pow(base, -1, 2**64))
    )


class Prefixes:
    """Hashes of any substrings of a byte array in constant time each."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        self.power, self.inverse = _powers(seed, 1 << max(21, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.power[: len(data)], out=self.sums[1:])

    def __call__(self, start, size) -> np.ndarray:
        return self.mixed((self.sums[start + size] - self.sums[start]) * self.inverse[start])

    def grams(self, size: int) -> np.ndarray:
        """The hash of every gram of one size."""
        return self.mixed((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])

    @staticmethod
    def mixed(x: np.ndarray) -> np.ndarray:
        x ^= x >> np.uint64(29)
        x *= _MIX
        x ^= x >> np.uint64(32)
        return x


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    blocks = np.concatenate([x, np.full(-len(x) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[: len(x) - width + 1], behind[width - 1 : len(x)])


def stretches(strips: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The stretches of some strings: strip, first and last passage, anchor, its hash, and the stretch's hash."""
    data = np.frombuffer(b"".join(strips), np.uint8)
    size = np.fromiter(map(len, strips), np.int64, len(strips))
    ends = np.cumsum(size)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    hashes = Prefixes(data)
    grams = hashes.grams(gram)
    # The upper half of the hash decides, then the place, so that the leftmost of equal grams is the anchor.
    ranked = grams & ~np.uint64(0xFFFFFFFF) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_min(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(anchor) + 1, bool)
    inside[-1] = False
    for end in ends:
        inside[max(0, end - length + 1) : end] = False
    new = np.flatnonzero(inside[:-1] & np.r_[True, (anchor[1:] != anchor[:-1]) | ~inside[:-2]])
    stop = np.flatnonzero(inside[:-1] & np.r_[(anchor[1:] != anchor[:-1]) | ~inside[1:-1], True])
    at = anchor[new]
    whole = hashes(new, stop - new + length) + hashes.mixed((at - new).astype(np.uint64) << np.uint64(32) | (stop - new).astype(np.uint64))
    strip = np.searchsorted(ends, new, "right")
    start = (ends - size)[strip]
    return strip, new - start, stop - start, at - start, grams[at].view(np.int64), whole.view(np.int64)


def find_stretches(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """Stretches of all texts: doc_id, text_key, first, last, anchor, gram and whole."""
    names = ["doc_id", "text_key", "first", "last", "anchor", "gram", "whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strips, row, offset, held = [], [], [], 0
            texts = batch["text"].cast(pa.binary())
            for i in range(len(batch) + 1):
                if i < len(batch) and len(text := texts[i].as_py() or b"") >= length:
                    for at in range(0, len(text) - length + 1, STRIP_BYTES):
                        strips.append(text[at : at + STRIP_BYTES + length - 1])
                        row.append(i)
                        offset.append(at)
                        held += len(strips[-1])
                if strips and (held >= STRIP_BYTES or i == len(batch)):
                    strip, *places, key, whole = stretches(strips, length, gram)
                    of, moved = np.array(row)[strip], np.array(offset)[strip]
                    columns = [batch["doc_id"].take(pa.array(of)), batch["text_key"].take(pa.array(of))]
                    columns += [pa.array((p + moved).astype(np.int32)) for p in places]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(key), pa.array(whole)], names)
                    strips, row, offset, held = [], [], [], 0

    return docs.mapInArrow(run, "doc_id long, text_key long, first int, last int, anchor int, gram long, whole long")


class Suffixes:
    """What follows and precedes the anchors of some contexts, compared through hashes.

    ``data`` joins the contexts, which have ``size`` symbols each, ``before`` of them before the
    anchor. Symbols are bytes or, if ``worded``, words and the white space between them by turns.
    """

    def __init__(self, data: np.ndarray, size: np.ndarray, before: np.ndarray, length: int, gram: int, seed: int, worded: bool = False):
        self.data, self.worded = data, worded
        self.at = np.cumsum(size) - size + before
        # No repeated passage of a stretch reaches further.
        self.room = {1: np.minimum(size - before, length), -1: np.minimum(before, length - gram)}
        self.hashes = Prefixes(self.data, seed)

    def common(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """The length of the common extension of suffixes a and b, forwards (1) or backwards (-1)."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.room[way][a], self.room[way][b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = 0 if way > 0 else middle
            same = self.hashes(self.at[a] - shift, middle) == self.hashes(self.at[b] - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def reach(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The common extensions of a and b both ways; of words, those that end with a word."""
        back, on = self.common(a, b, -1), self.common(a, b, 1)
        return (back & ~1, on - 1 | 1) if self.worded else (back, on)

    def compare(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """Below zero where a comes first, zero where they are equal."""
        shared = self.common(a, b, way)
        room = self.room[way]
        step = shared if way > 0 else -1 - shared
        last = len(self.data) - 1
        x, y = (self.data[np.clip(self.at[i] + step, 0, last)].astype(np.int64) for i in (a, b))
        x, y = np.where(shared < room[a], x, -1), np.where(shared < room[b], y, -1)
        return x - y


def merge_sort(cells: np.ndarray, compare: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sort within each cell (``cells`` ascends) by merging runs; all merges of a round at once."""
    order = np.arange(len(cells))
    start = np.searchsorted(cells, cells)
    end = np.searchsorted(cells, cells, "right")
    width = 1
    while width < (end - start).max(initial=0):
        place = np.arange(len(cells))
        run = (place - start) // width
        other = start + (run ^ 1) * width
        low, high = np.minimum(other, end), np.minimum(other + width, end)
        first = low.copy()
        # How many of the other run come before each row; equal ones of the left run do.
        while len(i := np.flatnonzero(low < high)):
            middle = (low[i] + high[i]) // 2
            ahead = compare(order[middle], order[i]) < (run[i] & 1)
            low[i], high[i] = np.where(ahead, middle + 1, low[i]), np.where(ahead, high[i], middle)
        merged = np.empty_like(order)
        merged[start + (run & ~1) * width + (place - start) % width + low - first] = order
        order, width = merged, width * 2
    return order


def extensions(cells: np.ndarray, suffixes: Suffixes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How far repeated passages reach before and after each anchor, and pairs that prove it.

    Suffixes sorted by what follows the anchor form a tree: all below a node share so
    many bytes. Within a node, the neighbours by what precedes the anchor share the most
    backwards. Going down the tree thus finds the farthest reach both ways.
    """
    n = len(cells)
    by_next = merge_sort(cells, lambda a, b: suffixes.compare(a, b, 1))
    by_last = np.empty(n, np.int64)
    by_last[merge_sort(cells, lambda a, b: suffixes.compare(a, b, -1))] = np.arange(n)
    left, right, proof = np.zeros(n, np.int64), np.zeros(n, np.int64), []
    shared = np.r_[0, suffixes.common(by_next[:-1], by_next[1:], 1)] if n else np.empty(0, np.int64)
    cut = np.r_[True, cells[by_next][1:] != cells[by_next][:-1]] if n else np.empty(0, bool)
    rows = by_next
    while len(rows):
        node = np.cumsum(cut) - 1
        alone = np.bincount(node)[node] == 1
        rows, shared, cut, node = rows[~alone], shared[~alone], cut[~alone], node[~alone]
        if not len(rows):
            break
        order = np.lexsort((by_last[rows], node))
        a, b = rows[order][:-1], rows[order][1:]
        together = node[order][:-1] == node[order][1:]
        a, b = a[together], b[together]
        back, on = suffixes.reach(a, b)
        long = back + on >= length
        a, b, back, on = a[long], b[long], back[long], on[long]
        new = (back > left[a]) | (back > left[b]) | (on > right[a]) | (on > right[b])
        proof.append(np.stack([a, b, back, on], axis=1)[new])
        for i in (a, b):
            np.maximum.at(left, i, back)
            np.maximum.at(right, i, on)
        # Part each node where its suffixes share least; whoever shares all that counts stays together and is done.
        starts = np.flatnonzero(cut)
        least = np.minimum.reduceat(np.where(cut, length, shared), starts)[np.cumsum(cut) - 1]
        going = least < length
        cut = cut | (shared == least)
        rows, shared, cut = rows[going], shared[going], cut[going]
    return left, right, np.concatenate(proof) if proof else np.empty((0, 4), np.int64)


def repeated_reach(cells: np.ndarray, data: np.ndarray, size: np.ndarray, before: np.ndarray, length: int, gram: int,
                   worded: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated passages reach before and after each context's anchor, every match compared symbol by symbol."""
    raw, width = data.tobytes(), data.itemsize
    for seed in count(1):
        suffixes = Suffixes(data, size, before, length, gram, seed, worded)
        left, right, proof = extensions(cells, suffixes, length)
        at = suffixes.at
        if all(raw[(at[a] - back) * width : (at[a] + on) * width] == raw[(at[b] - back) * width : (at[b] + on) * width]
               for a, b, back, on in proof.tolist()):
            return left, right


def compare_contexts(slice_: pd.DataFrame, length: int, gram: int) -> pd.DataFrame:
    """Reach of repeated passages around the anchors of a slice's contexts."""
    slice_ = slice_.sort_values("cell", kind="stable", ignore_index=True)
    contexts = slice_["context"].tolist()
    size = np.fromiter(map(len, contexts), np.int64, len(contexts))
    left, right = repeated_reach(slice_["cell"].to_numpy(), np.frombuffer(b"".join(contexts), np.uint8), size,
                                 slice_["before"].to_numpy().astype(np.int64), length, gram)
    return slice_[["gram", "whole"]].assign(left=left, right=right)[left + right >= length]


def compare_wordings(slice_: pd.DataFrame, words: int, gram: int) -> pd.DataFrame:
    """Where repeated passages of ``words`` words start and end in a slice's contexts, in bytes; ``before`` counts words."""
    slice_ = slice_.sort_values("cell", kind="stable", ignore_index=True)
    parts = [re.split(r"(\s+)", c.decode()) for c in slice_["context"]]
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    # Equal words, and equal white space, get equal numbers.
    number: dict[str, int] = {}
    data = np.fromiter((number.setdefault(p, len(number)) for c in parts for p in c), np.uint64, size.sum())
    before = 2 * slice_["before"].to_numpy().astype(np.int64)
    length = 2 * words - 1
    left, right = repeated_reach(slice_["cell"].to_numpy(), data, size, before, length, 2 * gram - 1, worded=True)
    ends = np.r_[0, np.cumsum(np.fromiter((len(p.encode()) for c in parts for p in c), np.int64, len(data)))]
    first = np.cumsum(size) - size
    start, end = (ends[first + before + x] - ends[first] for x in (-left, right))
    return slice_[["gram", "whole"]].assign(start=start, end=end)[left + right >= length]


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, text_key, spans) for texts with repeated passages; spans (start, end) of bytes may overlap."""
    with small_batches(docs.sparkSession):
        found = materialize(find_stretches(docs, length, gram))
    often = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    shared = materialize(found.join(materialize(often), "gram"))
    place = F.struct("doc_id", "text_key", "first", "last", "anchor")
    kinds = materialize(shared.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("at")))
    varied = materialize(kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"))
    # One text per kind of stretch is read again, and only where an anchor has several kinds.
    wanted = (
        kinds.join(varied, "gram").groupBy("at.doc_id", "at.text_key")
        .agg(F.collect_list(F.struct("gram", "whole", "at.first", "at.last", "at.anchor")).alias("places"))
    )

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, places in zip(batch["text"], batch["places"], strict=True):
                raw = text.encode()
                rows = [(p["gram"], p["whole"], p["anchor"] - p["first"], raw[p["first"] : p["last"] + length]) for p in places]
                yield pd.DataFrame(rows, columns=["gram", "whole", "before", "context"])

    contexts = _with_texts(docs, wanted, "inner").select("text", "places").mapInPandas(
        cut_out, "gram long, whole long, before int, context binary")
    reach = (
        sliced(contexts, "gram", "whole", CELL_CONTEXTS, SLICE_CONTEXTS).select("slice", "cell", "gram", "whole", "before", "context")
        .groupBy("slice").applyInPandas(lambda s: compare_contexts(s, length, gram), "gram long, whole long, left int, right int")
        .groupBy("gram", "whole").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    )
    twice = F.col("copies") > 1
    known = materialize(
        kinds.join(reach, ["gram", "whole"], "left").where(twice | F.col("left").isNotNull())
        .select("gram", "whole", F.when(~twice, F.col("left")).alias("left"), F.when(~twice, F.col("right")).alias("right"))
    )
    span = F.struct(
        F.coalesce(F.col("anchor") - F.col("left"), "first").alias("start"),
        F.coalesce(F.col("anchor") + F.col("right"), F.col("last") + length).alias("end"),
    )
    return (
        shared.join(known, ["gram", "whole"]).select("doc_id", "text_key", span.alias("span"))
        .groupBy("doc_id", "text_key").agg(F.collect_list("span").alias("spans"))
    )


def _with_texts(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    other = other.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), *[c for c in other.columns if c not in ("doc_id", "text_key")])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return docs.join(other, same, how).drop("_id", "_key")


def merged(spans: list) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: doc_id, n_bytes, removed (start, end) in order, and the bytes kept.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else,
    in the same document or another. Texts are UTF-8 bytes, and a null text is empty.
    Shorter texts are kept whole. Repeated rows are copies of each other. ``keep`` names
    further columns to return, packed into the struct ``row``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    row = [F.struct(*keep).alias("row")] if keep else []
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"), *row)
    spans = repeated_spans(docs.select("doc_id", "text", "text_key"), length, gram)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), 1024):
                batch = whole.slice(i, 1024)
                texts = [t.as_py() for t in batch["text"].cast(pa.binary())]
                removed = [merged(s or []) for s in batch["spans"].to_pylist()]
                kept = []
                for raw, gone in zip(texts, removed, strict=True):
                    edges = [0, *(x for s in gone for x in s), len(raw)]
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pa.array(list(map(len, texts)), pa.int64()),
                    "removed": pa.array([[{"start": a, "end": b} for a, b in gone] for gone in removed], kind),
                    "kept": pa.array(kept, pa.binary()),
                } | ({"row": batch["row"]} if keep else {})
                yield pa.RecordBatch.from_pydict(columns)

    joined = _with_texts(docs, spans, "left").select("doc_id", "text", "spans", *(["row"] if keep else []))
    schema = T.StructType(
        [joined.schema["doc_id"], *T.StructType.fromDDL("n_bytes long, removed array<struct<start: int, end: int>>, kept binary").fields]
        + ([joined.schema["row"]] if keep else [])
    )
    return joined.mapInArrow(cut, schema)


def word_edges(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and ends, in bytes of UTF-8. White space parts words."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = ~_SPACE[np.minimum(chars, len(_SPACE) - 1)]
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    if not text.isascii():
        width = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
        edges = np.r_[0, np.cumsum(width)][edges]
    return edges[::2], edges[1::2]


def word_stretches(text: str, words: int, gram: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of passages that share an anchor: first passage, the one after the last, the anchor and its hash."""
    starts, ends = word_edges(text)
    raw = np.frombuffer(text.encode(), np.uint8)
    for at in range(0, len(starts) - words + 1, STRIP_WORDS):
        start, end = (x[at : at + STRIP_WORDS + words - 1] for x in (starts, ends))
        hashes = Prefixes(raw[start[0] : end[-1]])
        first = start[: len(start) - gram + 1]
        grams = hashes(first - start[0], end[gram - 1 :] - first)
        ranked = grams & ~np.uint64(0xFFFFFFFF) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_sliding_min(ranked, words - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        yield at + new, at + np.r_[new[1:], len(anchor)], at + anchor[new], grams[anchor[new]].view(np.int64)


def repeated_word_spans(docs: DataFrame, words: int = WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """(doc_id, text_key, spans) for texts with passages of ``words`` words that recur; spans (start, end) of bytes overlap."""
    doc_id = docs.select("doc_id").schema

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *s) for i, text in enumerate(batch["text"].to_pylist()) for s in word_stretches(text, words, gram)]
            if found:
                of = pa.array(np.repeat([i for i, *_ in found], [len(first) for _, first, *_ in found]))
                *places, key = (np.concatenate(x) for x in list(zip(*found, strict=True))[1:])
                columns = [batch["doc_id"].take(of), batch["text_key"].take(of), *(pa.array(p, pa.int32()) for p in places)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(key)], ["doc_id", "text_key", "first", "stop", "anchor", "gram"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, places) in enumerate(zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True)):
                raw, (starts, ends) = text.encode(), word_edges(text)
                at = [int(starts[p["first"]]) for p in places]
                contexts = [raw[a : ends[p["stop"] + words - 2]] for a, p in zip(at, places, strict=True)]
                of = pa.array(np.full(len(places), i))
                columns = [batch["doc_id"].take(of), batch["text_key"].take(of), pa.array([p["gram"] for p in places], pa.int64()),
                           pa.array(at, pa.int32()), pa.array([p["anchor"] - p["first"] for p in places], pa.int32()), pa.array(contexts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "gram", "at", "before", "context"])

    with small_batches(docs.sparkSession):
        fields = T.StructType.fromDDL("text_key long, first int, stop int, anchor int, gram long").fields
        found = materialize(docs.mapInArrow(find, T.StructType([*doc_id, *fields])))
        often = materialize(found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"))
        places = found.join(often, "gram").groupBy("doc_id", "text_key").agg(
            F.collect_list(F.struct("gram", "first", "stop", "anchor")).alias("places"))
        fields = T.StructType.fromDDL("text_key long, gram long, at int, before int, context binary").fields
        around = _with_texts(docs, places, "inner").select("doc_id", "text_key", "text", "places")
        stretches = materialize(around.mapInArrow(cut_out, T.StructType([*doc_id, *fields])))
    for seed in count():
        # Kinds of stretches are grouped by their bytes; should two have one hash, others are taken.
        whole = F.xxhash64(F.lit(seed), "before", "context").alias("whole")
        kinds = materialize(stretches.groupBy("gram", "before", "context").agg(F.count(F.lit(1)).alias("copies")).select("*", whole))
        if kinds.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
            break
    reach = (
        sliced(kinds, "gram", "whole", CELL_CONTEXTS, SLICE_CONTEXTS).select("slice", "cell", "gram", "whole", "before", "context")
        .groupBy("slice").applyInPandas(lambda s: compare_wordings(s, words, gram), "gram long, whole long, start int, end int")
    )
    # What occurs twice whole is repeated whole.
    twice = kinds.where("copies > 1").select("gram", "whole", F.lit(0).alias("start"), F.length("context").alias("end"))
    known = materialize(twice.unionByName(reach).groupBy("gram", "whole").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    span = F.struct((F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))
    return stretches.select("doc_id", "text_key", "gram", "at", whole).join(known, ["gram", "whole"]) \
        .groupBy("doc_id", "text_key").agg(F.collect_list(span).alias("spans"))


@F.pandas_udf(T.StringType())
def _without_spans(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without some spans of their bytes; null where there are none."""

    def cut(text: str | None, spans: list | None) -> str | None:
        if text is None or spans is None:
            return None
        raw = text.encode()
        edges = [0, *(x for s in merged(spans) for x in s), len(raw)]
        return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()

    return pd.Series([cut(*x) for x in zip(text, spans, strict=True)], dtype=object)


def cut_repeated_wording(docs: DataFrame, words: int = WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """All documents and columns, and ``kept``: the text without the passages of ``words`` words that occur again.

    A passage runs from the start of a word to the end of another and recurs if the same
    bytes, again as whole words, also start anywhere else, in the same document or another.
    White space around it stays. Repeated rows are copies of each other. ``kept`` is null
    where nothing recurs.
    """
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    spans = repeated_word_spans(keyed.where("text IS NOT NULL").select("doc_id", "text", "text_key"), words, gram)
    # Only texts that change go to Python.
    kept = _without_spans(F.when(F.col("spans").isNotNull(), F.col("text")), F.col("spans"))
    return _with_texts(keyed, spans, "left").select(*docs.columns, kept.alias("kept"))
