"""Sampled segmentations of text into the pieces of a SentencePiece vocabulary.

All ways to cut a word into pieces form a lattice. A forward pass sums the weight
of all paths to each character; a backward pass then draws one piece at a time in
proportion to the paths that lead to it. So each segmentation comes up as often as
its share of the total weight. The draws depend only on the row's key, the place of
the word and a seed: a repeated run gives the same pieces however rows are
partitioned. Decoding always gives the text back.

No piece holds a space after another character. Hence the lattice of a text falls
into those of its words with their leading spaces, and equal words share one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.words import mix64, small_batches
from blotter.sources.tables import table_path

_BATCH_CHARS = 500_000
_RESCALE = 16  # characters after which path weights are scaled anew, so that they never vanish
_BASE = 0x9E3779B97F4A7C15
_BYTE_WEIGHT = 1e-5


class Vocabulary:
    """The pieces of a SentencePiece model file with byte fallback.

    The model's scores rank its pieces. A piece of rank r gets the weight
    ``(r + 3) ** -sharpness``, as word frequencies fall with their rank.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=model)
        self.size = pieces.get_piece_size()
        self.bytes_of, self.byte_ids, strings, weights = [], np.zeros(256, np.int32), {}, {}
        for i in range(self.size):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
                self.bytes_of.append(b"")
            else:
                strings[piece.replace("▁", " ")] = i
                weights[i] = (3 - pieces.get_score(i)) ** -sharpness
                self.bytes_of.append(piece.replace("▁", " ").encode())
        self.longest = max(map(len, strings))
        chars, begins = _code_points(list(strings))
        hashes = _Hashes(chars).of(begins[:-1], np.diff(begins))
        self._bits = 22
        self._slots = np.full(1 << self._bits, -1, np.int32)
        order = np.argsort(hashes)
        self._hashes, self._ids = hashes[order], np.fromiter(strings.values(), np.int32)[order]
        self._weights = np.array([weights[i] for i in self._ids])
        slot = (self._hashes >> np.uint64(64 - self._bits)).astype(np.int64)
        self._slots[slot[::-1]] = np.arange(len(slot), dtype=np.int32)[::-1]  # the first of each slot
        self._most = int(np.bincount(slot).max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and weight of the pieces with these hashes; weight 0 where there is none."""
        at = self._slots[(hashes >> np.uint64(64 - self._bits)).astype(np.int64)]
        ids, weights = np.zeros(len(hashes), np.int32), np.zeros(len(hashes))
        maybe = np.flatnonzero(at >= 0)
        for step in range(self._most):
            place = np.minimum(at[maybe] + step, len(self._ids) - 1)
            same = self._hashes[place] == hashes[maybe]
            ids[maybe[same]], weights[maybe[same]] = self._ids[place[same]], self._weights[place[same]]
        return ids, weights

    def decode(self, ids: list[int]) -> str:
        """The text that was cut into ``ids``."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    joined = "".join(texts)
    return (np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64),
            np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)]))


class _Hashes:
    """Hashes of any stretch of a row of characters, each in constant time."""

    def __init__(self, chars: np.ndarray):
        n = len(chars) + 1
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(mix64(chars + np.uint64(_BASE)) * _powers(_BASE, n)[:n - 1], out=self.sums[1:])
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), n)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix64((self.sums[start + length] - self.sums[start]) * self.inverse[start])


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_tables.get(base, ())) < n:
        factors = np.full(max(n, 2 * _BATCH_CHARS), np.uint64(base))
        factors[0] = 1
        _tables[base] = np.multiply.accumulate(factors)
    return _tables[base]


def _as_bytes(ids: np.ndarray, owners: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece, given as size + code point, by their UTF-8 bytes."""
    point = ids.astype(np.int64) - vocabulary.size
    if not (point >= 0).any():
        return ids, owners
    n = np.where(point < 0, 1, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000))
    at = np.repeat(np.arange(len(ids)), n)
    left = np.repeat(np.cumsum(n), n) - np.arange(len(at)) - 1  # bytes after this one
    point, n = point[at], n[at]
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[n]
    value = np.where(left == n - 1, lead | (point >> (6 * left)), 0x80 | ((point >> (6 * left)) & 0x3F))
    return np.where(point < 0, ids[at], vocabulary.byte_ids[np.where(point < 0, 0, value)]), owners[at]


def sample_pieces(texts: list[str], keys: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """One sampled segmentation for each text; ``keys`` (64-bit) seed the draws."""
    chars, begins = _code_points([" " + x if x else "" for x in texts])
    if not len(chars):
        return [np.zeros(0, np.int32) for _ in texts]
    space = chars == 0x20
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[begins[:-1][np.diff(begins) > 0]] = True
    starts = np.flatnonzero(opens)
    lengths = np.diff(np.append(starts, len(chars)))
    hashes = _Hashes(chars)
    _, first, word_of = np.unique(hashes.of(starts, lengths), return_index=True, return_inverse=True)

    # The longest words come first, so the words that reach a place are the first so
    # many. A column holds the pieces that end at one character of one word, by length.
    order = np.argsort(-lengths[first], kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    word_of, first = rank[word_of], first[order]
    reach = len(first) - np.cumsum(np.bincount(lengths[first]))[:-1]
    base = np.concatenate([[0], np.cumsum(reach)])
    place = np.concatenate([starts[first[:n]] + i for i, n in enumerate(reach)])
    longest = vocabulary.longest
    ids = np.zeros((longest, len(place)), np.int32)
    weights = np.zeros((longest, len(place)))
    for n in range(1, min(longest, len(reach)) + 1):
        ids[n - 1, base[n - 1]:], weights[n - 1, base[n - 1]:] = vocabulary.find(
            hashes.of(place[base[n - 1]:] - n + 1, n))
    alone = np.flatnonzero(weights[0] == 0)
    ids[0, alone], weights[0, alone] = vocabulary.size + chars[place[alone]].astype(np.int32), _BYTE_WEIGHT

    # Forward: the total weight of all paths to the end of each character. Draws compare
    # the pieces that end at one character only, so a word's recent sums may be scaled.
    total = np.empty(len(place))
    for i, words in enumerate(reach):
        here = slice(base[i], base[i + 1])
        for n in range(1, min(i, longest) + 1):
            weights[n - 1, here] *= total[base[i - n]:base[i - n] + words]
        total[here] = weights[:, here].sum(axis=0)
        if i % _RESCALE == _RESCALE - 1:
            scale = total[here].copy()
            for recent in base[max(0, i - longest + 1):i + 1]:
                total[recent:recent + words] /= scale
    for n in range(1, longest):
        weights[n] += weights[n - 1]
    reached = np.ascontiguousarray(weights.T)

    # Backward: draw the piece that ends each word, then the one before it.
    owner = np.searchsorted(begins, starts, side="right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, begins[:-1])[owner]
    seeds = mix64(keys[owner] + number.astype(np.uint64) * np.uint64(_BASE))
    active, word, end, drawn = np.arange(len(starts)), word_of, lengths - 1, []
    while len(active):
        at = base[end] + word
        chance = (mix64(seeds[active] + np.uint64(len(drawn) + 1)) >> np.uint64(11)) / float(1 << 53)
        sums = reached[at]
        length = np.minimum((sums <= (chance * sums[:, -1])[:, None]).sum(axis=1), longest - 1)
        drawn.append((active, ids[length, at]))
        on = end > length
        active, word, end = active[on], word[on], (end - length - 1)[on]
    count = np.zeros(len(starts), np.int64)
    for words, _ in drawn:
        count[words] += 1
    last = np.cumsum(count) - 1
    out = np.zeros(int(count.sum()), np.int32)
    for step, (words, found) in enumerate(drawn):
        out[last[words] - step] = found
    out, of = _as_bytes(out, np.repeat(owner, count), vocabulary)
    return np.split(out.astype(np.int32), np.searchsorted(of, np.arange(1, len(texts))))


def _parts(texts: list[str]) -> Iterator[tuple[int, str]]:
    """Texts, the long ones in parts that begin at a space; a part comes without that space."""
    for i, text in enumerate(texts):
        start = 0
        while len(text) - start > _BATCH_CHARS:
            space = text.rfind(" ", start + 1, start + _BATCH_CHARS)
            while space > start + 1 and text[space - 1] == " ":
                space -= 1
            if space <= start + 1:  # one run fills the part
                space = text.find(" ", start + _BATCH_CHARS)
                if space < 0:
                    break
            yield i, text[start:space]
            start = space + 1
        yield i, text[start:]


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Columns ``id_col``, pieces (array of ids) and lossless for every row of ``docs``.

    The pieces are drawn anew for each ``seed``. ``lossless`` tells that decoding
    gave the text back. A null or empty text has no pieces. ``model_file`` is a
    path on the driver; Spark hands the file to the executors.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            vocabulary = Vocabulary(file.read(), sharpness)
        for batch in small_batches(batches, 1, most_bytes=_BATCH_CHARS):
            yield encode(batch, vocabulary)

    def encode(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
        texts, keys = batch.column(1).to_pylist(), batch.column(2).to_numpy().view(np.uint64)
        if len(texts) > 1 or len(texts[0]) <= _BATCH_CHARS:
            pieces = sample_pieces(texts, keys, vocabulary)
        else:
            found = [sample_pieces([part or " "], mix64(keys + np.uint64(n)), vocabulary)[0]
                     for n, (_, part) in enumerate(_parts(texts))]
            pieces = [np.concatenate(found)]
        lossless = [vocabulary.decode(x.tolist()) == text for x, text in zip(pieces, texts)]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in pieces])]).astype(np.int32)
        flat = np.concatenate(pieces) if pieces else np.zeros(0, np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(offsets, flat), pa.array(lossless, pa.bool_())],
            [id_col, "pieces", "lossless"])

    rows = docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       F.xxhash64(F.lit(seed), id_col).alias("key"))
    return rows.mapInArrow(run, T.StructType([
        docs.schema[id_col], T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("lossless", T.BooleanType())]))


def decode_pieces(rows: DataFrame, model_file: str, pieces_col: str = "pieces") -> DataFrame:
    """Add ``decoded``, the text that was cut into ``pieces_col``; null stays null."""
    spark = rows.sparkSession
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with open(SparkFiles.get(name), "rb") as file:
            vocabulary = Vocabulary(file.read())
        for batch in batches:
            yield batch.map(lambda ids: None if ids is None else vocabulary.decode(ids))

    return rows.withColumn("decoded", decode(pieces_col))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`encode_texts` of all documents with ``piece_bpe_32k.model`` of $TOKENIZER_DIR."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "lossless", "pieces")
