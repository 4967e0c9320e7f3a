"""Token-id files: each document compressed by itself, with one dictionary for all.

A file is MAGIC, the zstandard frames of its documents in order, their index, and a
tail that says where the index begins, how many documents it has and which
dictionary (by SHA-256) the frames need. The index holds doc_id, end of frame and
number of ids of each document, so that reading one document takes two short reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revalloc.llm.pieces import PieceTable
from revalloc.session import fresh_dir, materialize

MAGIC = b"TOKENS1\n"
INDEX = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("end", "<u8"), ("n_tokens", "<u4")])
TAIL = np.dtype([("index_at", "<u8"), ("documents", "<u8"), ("dictionary", "V32")])
# The dictionary: its size, and the documents it is trained on, at most.
DICTIONARY_BYTES = 64 * 1024
TRAINING_DOCUMENTS = 2000
TRAINING_BYTES = 16 * 1024
FILE_BYTES = 64 << 20
KEPT_WORDS = 800_000


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


BYTE_LETTERS = byte_letters()


class WordTokenizer:
    """A tokenizers-library vocabulary that drops white space, applied to each distinct word once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.tokenize = self.library.model.tokenize
        self.texts = PieceTable(self._word_ids, KEPT_WORDS)

    def _library_ids(self, word: str) -> list[int]:
        return self.library.encode(word, add_special_tokens=False).ids

    def _word_ids(self, words: list[bytes]) -> tuple[list[int], list[int]]:
        """Ids of words as white space separates them.

        Lower-case words of letters go to the vocabulary's model at once, as the steps
        before it leave them whole. Full stops and commas behind them are tokens of their own.
        """
        ids, edges, marks = [], [0], {"": []}
        for raw in words:
            word = raw.decode()
            bare = word.rstrip(".,")
            if bare.isalpha() and bare == bare.lower() and (bare.isascii() or is_normalized("NFC", bare)):
                end = word[len(bare) :]
                if end not in marks:
                    marks[end] = self._library_ids(end)
                ids += [t.id for t in self.tokenize(raw[: len(raw) - len(end)].decode("latin-1").translate(BYTE_LETTERS))]
                ids += marks[end]
            else:
                ids += self._library_ids(word)
            edges.append(len(ids))
        return ids, np.diff(edges)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin and end."""
        return self.texts(_words((t or "").encode()) for t in texts)


def _words(text: bytes) -> list[bytes]:
    """What white space separates. The vocabulary ignores case, so fewer words differ in lower case.

    With accents that follow their letters (U+0300 to U+036F) case matters to how they join.
    """
    return (text if b"\xcc" in text or b"\xcd" in text else text.lower()).split()


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    """Keeps the words between the tasks of a Python worker."""
    return WordTokenizer(definition)


def _serialized(ids: np.ndarray, end_id: int) -> bytes:
    return np.append(ids, end_id).astype("<u4").tobytes()


def train_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A dictionary for id arrays, from the documents with the smallest hashes of doc_id."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select("doc_id", F.substring("text", 1, TRAINING_BYTES).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id", "left_semi").limit(TRAINING_DOCUMENTS).toPandas()["text"]
    ids, edges = _tokenizer(definition)([t if isinstance(t, str) else None for t in sample])
    samples = [_serialized(ids[a:b], end_id)[:TRAINING_BYTES] for a, b in zip(edges, edges[1:], strict=False)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        # Too few or too uniform samples to train on: their own bytes serve as the dictionary.
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\0" * 8


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Tokenize whole texts and write them in doc_id order.

    ``definition`` is the content of a tokenizer file. ``end_id`` follows every document;
    a null or empty text has that id alone. Returns the files in order: (path, start),
    start being the number of ids in all files before. The folder, which all executors
    must share, also gets the dictionary, named by its hash.
    """
    spark = docs.sparkSession
    folder = folder or fresh_dir(spark, "tokens")
    dictionary = train_dictionary(docs, definition, end_id)
    digest = hashlib.sha256(dictionary).digest()
    fs, base = pafs.FileSystem.from_uri(folder)
    fs.create_dir(base, recursive=True)
    with fs.open_output_stream(f"{base}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)
    shared = spark.sparkContext.broadcast((definition, dictionary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, trained = shared.value
        tokenizer, task = _tokenizer(text), TaskContext.get()
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained)).compress
        fs, base = pafs.FileSystem.from_uri(folder)
        files, index, out = [], [], None

        def close():
            at = out.tell()
            out.write(np.array(index, INDEX).tobytes())
            out.write(np.array([(at, len(index), digest)], TAIL).tobytes())
            out.close()
            files[-1]["tokens"] = sum(row[-1] for row in index)
            index.clear()

        for whole in batches:
            for i in range(0, len(whole), 512):
                batch = whole.slice(i, 512)
                ids, edges = tokenizer(batch["text"].to_pylist())
                for doc_id, a, b in zip(batch["doc_id"].to_pylist(), edges, edges[1:], strict=False):
                    if out is None:
                        path = f"{task.partitionId():06d}-{task.taskAttemptId()}-{len(files):04d}.tokens"
                        out = fs.open_output_stream(f"{base}/{path}")
                        out.write(MAGIC)
                        files.append({"part": task.partitionId(), "number": len(files), "path": f"{folder}/{path}"})
                    out.write(compress(_serialized(ids[a:b], end_id)))
                    index.append((doc_id or 0, doc_id is not None, out.tell(), b - a + 1))
                    if out.tell() >= FILE_BYTES:
                        close()
                        out = None
        if out is not None:
            close()
        if files:
            yield pa.RecordBatch.from_pylist(files)

    schema = "part int, number int, path string, tokens long"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialize(ordered.mapInArrow(_typed(write, schema), schema))
    # One row per file, not per document, is numbered here.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _typed(fn, schema: str):
    """Give the batches of ``fn`` the types and order of ``schema``."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")])
    return lambda batches: (
        pa.RecordBatch.from_arrays([b[f.name].cast(f.type) for f in fields], schema=fields) for b in fn(batches)
    )


def _index(stream, size: int) -> tuple[np.ndarray, bytes]:
    """A file's index and the hash of its dictionary."""
    stream.seek(size - TAIL.itemsize)
    tail = np.frombuffer(stream.read(TAIL.itemsize), TAIL)[0]
    stream.seek(int(tail["index_at"]))
    return np.frombuffer(stream.read(int(tail["documents"]) * INDEX.itemsize), INDEX), tail["dictionary"].tobytes()


@lru_cache(maxsize=4)
def _decompressor(folder: str, digest: bytes) -> zstandard.ZstdDecompressor:
    fs, base = pafs.FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{base}/{digest.hex()}.dictionary") as f:
        dictionary = f.read()
    if hashlib.sha256(dictionary).digest() != digest:
        raise ValueError("the dictionary isn't the one that the file was written with")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))


def read_document(path: str, place: int) -> np.ndarray:
    """The ids of one document of a file, read alone."""
    fs, inner = pafs.FileSystem.from_uri(path)
    with fs.open_input_file(inner) as f:
        index, digest = _index(f, f.size())
        begin = int(index["end"][place - 1]) if place else len(MAGIC)
        f.seek(begin)
        frame = f.read(int(index["end"][place]) - begin)
    return np.frombuffer(_decompressor(path.rpartition("/")[0], digest).decompress(frame), "<u4")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of every document in the files (path, start).

    tokens are its ids as little-endian unsigned 32-bit integers, end id included.
    """
    schema = "doc_id long, start long, n_tokens long, tokens binary"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                fs, inner = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(inner) as f:
                    index, digest = _index(f, f.size())
                    decompress = _decompressor(path.rpartition("/")[0], digest).decompress
                    f.seek(0)
                    if f.read(len(MAGIC)) != MAGIC:
                        raise ValueError(f"not a token file: {path}")
                    ends, counts = index["end"].astype(np.int64), index["n_tokens"].astype(np.int64)
                    sizes, starts = np.diff(ends, prepend=len(MAGIC)), start + np.cumsum(counts) - counts
                    for i in range(0, len(index), 1000):
                        part = slice(i, i + 1000)
                        yield pd.DataFrame({
                            "doc_id": pd.Series(index["doc_id"][part]).where(index["known"][part] > 0).astype("Int64"),
                            "start": starts[part], "n_tokens": counts[part],
                            "tokens": [decompress(f.read(int(n))) for n in sizes[part]],
                        })

    return files.repartition(max(1, files.count())).mapInPandas(read, schema)
