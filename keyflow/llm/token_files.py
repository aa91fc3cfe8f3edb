"""Token ids of a corpus as packed binary files, in the order of the document ids.

``write_token_files`` sorts the documents, and each task of the sort encodes its texts
and writes files of bounded size.  A Parquet table beside them tells where every
document lies.  Files carry fresh names and count only once their task has delivered
its rows of that table, so a lost executor leaves at most an unused file behind.
``read_token_files`` reads documents back by the files' block index.

Most of a text consists of words that recur.  A byte-level tokenizer joins nothing
across a change from text to white space, so texts are cut there and a word that recurs
is encoded once; the ids are those of the whole text.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from keyflow.llm.common import portions
from keyflow.llm.id_file import IdFile, IdFileWriter

END_ID = 0
IDS_PER_FILE = 1 << 26
_IDS_PER_TASK = 1 << 24

# By byte: ASCII white space; whatever is certainly none; the last byte of a longer character that may be white space, and
# the one before it; the letter that a byte-level vocabulary writes for the byte.
_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, list(b" \t\n\v\f\r"))
_INK = ~_SPACE & ~np.isin(_BYTE, range(0x1C, 0x20))
_LAST, _BEFORE = np.isin(_BYTE, [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]), np.isin(_BYTE, [0x80, 0x81, 0x9A, 0xC2])
_SHOWN = np.isin(_BYTE, [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
_LETTER = np.where(_SHOWN, _BYTE, 255 + np.cumsum(~_SHOWN)).astype("<u2")
# One blank or line feed, letters or digits, then other signs.  A tokenizer parts these words behind a line feed and before
# the signs, if anywhere ("'ll" is one part, so no apostrophes).
_PLAIN = r"^[ \n](?:[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}]+|[0-9]+)[!-&(-/:-@\[-`{-~]*$"
_SIGN = np.isin(_BYTE, [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)])
# Words whose ids may differ when others stand beside them: without white space in front, or with some at the end.
_ALONE = r"^[^ \t-\r]|^$|[\s\v\x1C-\x1F\x{85}\p{Z}]$"
_KEPT, _LONGEST = 1 << 18, 64  # words remembered, and the bytes of those worth it
_CHUNK, _AT_ONCE = 1 << 10, 64  # bytes of joined words in a string for the tokenizer, and strings in a call


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, as many as its size says."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _content(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings in a row, and where each begins and the last ends."""
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int32)[strings.offset:][:len(strings) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


class PieceEncoder:
    """Encodes texts word by word with a byte-level tokenizer, whose special tokens count as ordinary text."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._merges = Tokenizer(self._tokenizer.model)  # takes the vocabulary's letters and doesn't part words
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes that an id stands for
        self._widths[list(vocabulary.values())] = list(map(len, vocabulary))
        # Words, where the ids of each begin and the last ones end, ids.
        self._known = pa.array([], pa.string()), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encode_each(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many belong to each."""
        found = [np.zeros(0, np.uint32)]
        for a in range(0, len(words), _CHUNK):
            strings = words[a:a + _CHUNK].to_pylist()
            found += [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        return np.concatenate(found), np.fromiter(map(len, found[1:]), np.int64, len(words))

    def _encode_joined(self, words: pa.StringArray, plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that may stand side by side, with few calls of the tokenizer."""
        data, bounds = _content(words)
        cuts = [0, *bounds[np.flatnonzero(np.diff(bounds // _CHUNK))].tolist(), len(data)]
        borders, tokenizer, letters, code = bounds[1:], self._tokenizer, data, "utf-8"
        if plain:
            left, right = data[:-1], data[1:]
            borders = np.append(np.flatnonzero(_SPACE[left] & (left != 32) | _SPACE[right] | _SIGN[right] & ~_SIGN[left]) + 1, len(data))
            tokenizer, letters, code = self._merges, _LETTER[data], "utf-16-le"
        strings = [letters[a:b].tobytes().decode(code) for a, b in zip(cuts, cuts[1:]) if a < b]
        found = [np.zeros(0, np.uint32)]
        for a in range(0, len(strings), _AT_ONCE):
            found += [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(strings[a:a + _AT_ONCE], add_special_tokens=False)]
        ids = np.concatenate(found)
        ends = np.cumsum(self._widths[ids])
        if len(words) and (ends[-1] != len(data) or not np.isin(borders, ends).all()):
            return self._encode_each(words)  # this vocabulary joins across words
        return ids, np.diff(np.searchsorted(ends, bounds, "right"))

    def _places(self, words: pa.StringArray) -> np.ndarray:
        """Where the known words hold each of these distinct ones; new ones are encoded and added."""
        known, starts, ids = self._known
        places = pc.index_in(words, value_set=known)
        new = np.flatnonzero(places.is_null().to_numpy(zero_copy_only=False))
        places = places.fill_null(0).to_numpy().astype(np.int64)
        strings = words.take(pa.array(new))
        alone, plain = (pc.match_substring_regex(strings, p).to_numpy(zero_copy_only=False) for p in (_ALONE, _PLAIN))
        for which, encode in ((alone, self._encode_each), (~alone & plain, lambda w: self._encode_joined(w, True)),
                              (~alone & ~plain, lambda w: self._encode_joined(w, False))):
            part = strings.filter(pa.array(which))
            places[new[which]] = len(known) + np.arange(len(part))
            more, sizes = encode(part)
            known, starts, ids = pa.concat_arrays([known, part]), np.append(starts, starts[-1] + np.cumsum(sizes)), np.append(ids, more)
        self._known = known, starts, ids
        return places

    def _forget(self, used: np.ndarray) -> None:
        """Drop long words and, if there are too many, those not used just now."""
        known, starts, ids = self._known
        keep = pc.binary_length(known).to_numpy() <= _LONGEST
        if len(known) > _KEPT:
            keep &= np.isin(np.arange(len(known)), used)
        if not keep.all():
            kept = np.flatnonzero(keep)[-_KEPT:]
            sizes = np.diff(starts)[kept]
            self._known = known.take(pa.array(kept)), np.append(0, np.cumsum(sizes)), ids[_spans(starts[kept], sizes)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, with the end id behind each text, and how many belong to each.

        Words begin with the white space before them.  Every distinct one is looked up once.
        """
        data, bounds = _content(pc.fill_null(texts, "").cast(pa.string()))
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = _SPACE[data[1:]] & _INK[data[:-1]]
        begins[bounds] = False
        at = np.flatnonzero(begins)
        at = at[~(_LAST[data[at - 1]] & _BEFORE[data[at - 2]])]
        first = np.searchsorted(at, bounds)
        at = np.insert(at, first, bounds).astype(np.int32)
        coded = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data)).dictionary_encode()
        used = self._places(coded.dictionary)
        _, starts, ids = self._known
        places = used[coded.indices.to_numpy()]
        sizes = np.diff(starts)[places]
        all_ids = ids[_spans(starts[places], sizes)]
        text_ends = np.append(0, np.cumsum(sizes))[first + np.arange(len(first))]
        self._forget(used)
        return np.insert(all_ids, text_ends[1:], end_id), np.diff(text_ends) + 1


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> PieceEncoder:
    """One for all tasks of a Python process."""
    return PieceEncoder(tokenizer)


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or an address such as ``s3://``."""
    if folder.startswith("file:/"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), os.path.abspath(folder))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, id_column: str = "doc_id", text_column: str = "text",
                      end_id: int = END_ID, ids_per_file: int = IDS_PER_FILE) -> None:
    """Encode every text, append ``end_id`` to each and write the ids into ``folder``, documents in ascending order of their ids.

    All executors must reach the folder, which has to be new.  Null texts count as
    empty, rows without an id come last, and repeated rows are written each time.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    id_field = T.StructField("id", docs.schema[id_column].dataType)
    schema = T.StructType([id_field, *(T.StructField(c, T.LongType()) for c in ("task", "number")), T.StructField("file", T.StringType()),
                           *(T.StructField(c, T.LongType()) for c in ("first", "n_tokens"))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer.value), TaskContext.get().partitionId()
        files, path = _files(folder)
        files.create_dir(path, recursive=True)
        out, name, number = None, "", 0
        for batch in batches:
            done = 0
            for texts in portions(batch[1]):
                ids, sizes = encoder.encode(texts, end_id)
                if out is None:
                    name = f"{uuid.uuid4().hex}.ids"
                    out = IdFileWriter(files, f"{path}/{name}")
                first = out.size + np.cumsum(sizes) - sizes
                out.append(ids)
                n = len(texts)
                rows = [batch[0].slice(done, n), np.full(n, task), np.full(n, number), pa.array([name] * n), first, sizes]
                if out.size >= ids_per_file:
                    out.close()
                    out, number = None, number + 1
                yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in rows], names=schema.fieldNames())
                done += n
        if out:
            out.close()

    ordered = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).orderBy(F.col("id").asc_nulls_last())
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/documents")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """(id, file, first, n_tokens, start): where each document's ids lie in its file, and in all files taken one after the other."""
    rows = spark.read.parquet(f"{folder}/documents")
    sizes = rows.groupBy("task", "number").agg(F.sum("n_tokens").alias("size"))  # one row per file
    before = F.sum("size").over(Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1))
    return rows.join(sizes.select("task", "number", F.coalesce(before, F.lit(0)).alias("before")), ["task", "number"]).select(
        "id", "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start"))


def read_rows(folder: str, rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, start, n_tokens, ids) for rows of the token index; rows whose ids lie side by side are read together."""
    files, path = _files(folder)
    name, source = None, None
    for batch in rows:
        names, firsts, sizes = batch["file"].to_pylist(), batch["first"].to_pylist(), batch["n_tokens"].to_pylist()
        a = 0
        while a < len(names):
            b = a + 1
            while b < len(names) and names[b] == names[a] and firsts[b] == firsts[b - 1] + sizes[b - 1] and firsts[b] - firsts[a] < 1 << 18:
                b += 1
            if names[a] != name:
                if source:
                    source.close()
                name, source = names[a], IdFile(files, f"{path}/{names[a]}")
            # Arrow takes the ids as they lie: it would never free memory that it got as memoryviews.
            bounds = 4 * np.append(0, np.cumsum(sizes[a:b]))
            data = np.ascontiguousarray(source.read(firsts[a], firsts[b - 1] + sizes[b - 1]))
            ids = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
            part = batch.slice(a, b - a)
            yield pa.record_batch([part["id"], part["start"], part["n_tokens"], ids], names=["id", "start", "n_tokens", "ids"])
            a = b
    if source:
        source.close()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, n_tokens, ids) of every document; ``ids`` holds unsigned 32-bit numbers, the lowest byte first."""
    index = token_index(spark, folder)
    total = spark.read.parquet(f"{folder}/documents").agg(F.sum("n_tokens")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _IDS_PER_TASK)
    schema = T.StructType([index.schema["id"], index.schema["start"], index.schema["n_tokens"], T.StructField("ids", T.BinaryType())])
    span = F.floor(F.col("first") / _IDS_PER_TASK * 16)
    ordered = index.repartition(tasks, "file", span).sortWithinPartitions("file", "first")
    return ordered.mapInArrow(lambda rows: read_rows(folder, rows), schema)
