"""Document fingerprints that tell how much of a text lies in another one.

A fingerprint keeps the hashes of a text's word shingles that fall below a fixed
fraction of all values, so a long text keeps more of them than a short one and
the overlap of very unequal texts can still be estimated. Short texts would keep
next to nothing; therefore the ``LEAST_KEPT`` smallest hashes stay in any case.
Fingerprints merge: the union of two, cut in the same way, is that of both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.words import shingle_hashes, small_batches, word_hashes

SHINGLE_WORDS = 5
#: A long text keeps this share only, so a short one within it is found by what it has there.
#: At a quarter, a passage of 30 words has nothing there in one of 1800 cases.
KEPT_FRACTION = 1 / 4
LEAST_KEPT = 16


def keep_lowest(shingles: np.ndarray, fraction: float = KEPT_FRACTION) -> np.ndarray:
    """The part of ascending, distinct hashes that a fingerprint keeps."""
    below = int(np.searchsorted(shingles, np.uint64(int(fraction * (1 << 64)))))
    return shingles[:max(below, LEAST_KEPT)]


def containment(one: np.ndarray, two: np.ndarray, fraction: float = KEPT_FRACTION) -> float:
    """The estimated share of the smaller text's shingles that the other has too.

    Only the range of hashes that both fingerprints cover is compared. Two empty
    texts are alike, and an empty one is unlike any other.
    """
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    limit = int(fraction * (1 << 64))
    # With fewer than LEAST_KEPT hashes, a fingerprint holds the whole set.
    ends = [max(limit, int(x[-1])) if len(x) >= LEAST_KEPT else (1 << 64) - 1 for x in (one, two)]
    end = np.uint64(min(ends))
    one, two = one[one <= end], two[two <= end]
    if not len(one) or not len(two):
        return 0.0
    return len(np.intersect1d(one, two, assume_unique=True)) / min(len(one), len(two))


def as_text(kept: np.ndarray) -> str:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return kept.astype(">u8").tobytes().hex()


def _fingerprints(texts: pa.Array) -> list[np.ndarray]:
    words, begins = word_hashes(texts)
    return [keep_lowest(shingle_hashes(words[a:b], SHINGLE_WORDS)) for a, b in zip(begins[:-1], begins[1:])]


def text_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col`` and fingerprint (binary, 8 bytes for each kept hash) of every row.

    A null or empty text has an empty fingerprint.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            kept = [x.astype(">u8").tobytes() for x in _fingerprints(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary())], [id_col, "fingerprint"])

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, T.StructType(
        [docs.schema[id_col], T.StructField("fingerprint", T.BinaryType())]))


def compare_texts(rows: DataFrame, text_col: str, other_cols: list[str]) -> DataFrame:
    """Replace texts by their fingerprints and tell how much of ``text_col`` is in each of ``other_cols``.

    Each text column becomes its fingerprint, as text. For each of ``other_cols`` a column
    ``near_<name>`` follows with the :func:`containment` of the two, from 0 to 1. All other
    columns stay. A null text is empty; two empty texts are alike.
    """
    texts = [text_col, *other_cols]
    carried = [name for name in rows.columns if name not in texts]
    fields = [rows.schema[name] for name in carried]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = range(len(carried), len(carried) + len(texts))
        for batch in small_batches(batches, *places):
            own, *others = (_fingerprints(batch.column(i)) for i in places)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(carried)], *(pa.array(map(as_text, x), pa.string()) for x in (own, *others)),
                 *(pa.array(map(containment, own, x), pa.float64()) for x in others)],
                [*carried, *texts, *(f"near_{name}" for name in other_cols)])

    return rows.select(*carried, *(F.col(name).cast("string").alias(name) for name in texts)).mapInArrow(run, T.StructType(
        [*fields, *(T.StructField(name, T.StringType()) for name in texts),
         *(T.StructField(f"near_{name}", T.DoubleType()) for name in other_cols)]))
