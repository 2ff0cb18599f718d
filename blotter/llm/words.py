"""Word and shingle hashes of whole batches of text, computed with numpy.

The bytes of an Arrow string column are hashed in place, so no Python object is
made for a word. Equal words get equal 64-bit hashes on every machine. ASCII
letters count as lower case. Two word forms exist: runs of non-blank characters
(``BLANK_SEPARATED``), and runs of ASCII letters, digits and non-ASCII
characters (``ALPHANUMERIC``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEGMENT = 1 << 16  # bytes hashed at once; small enough to stay in the cache

BLANK_SEPARATED = np.ones(256, dtype=bool)
BLANK_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_draw = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_SHINGLE_FACTORS = _draw.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def small_batches(batches: Iterable[pa.RecordBatch], *columns: int, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text in ``columns`` stays within ``most_bytes``, or is in one row."""
    for batch in batches:
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(i)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                    for i in columns)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, _SEGMENT + 1), np.uint64(base))
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _segments(data: np.ndarray, in_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about ``_SEGMENT`` bytes that end outside words."""
    start = 0
    while start < len(data):
        end = min(start + _SEGMENT, len(data))
        while end < len(data) and in_word[data[end]]:
            ahead = np.flatnonzero(~in_word[data[end:end + 4096]])
            end = end + int(ahead[0]) if len(ahead) else min(end + 4096, len(data))
        yield start, end
        start = end


def word_hashes(texts: pa.Array, in_word: np.ndarray = BLANK_SEPARATED,
                positions: bool = False) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and the index of each text's first word.

    The second array has one entry more than there are texts. With
    ``positions``, a third array holds the byte at which each word begins,
    counted over all texts in a row.
    """
    data, begins = text_bytes(texts)
    inverse = pow(_BASE, -1, 1 << 64)
    first_bytes = np.zeros(len(data) + 1, dtype=bool)
    first_bytes[begins] = True
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, end in _segments(data, in_word):
        part = data[start:end]
        word = in_word[part]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1] | first_bytes[start + 1:end]
        closes[:-1] &= ~word[1:] | first_bytes[start + 1:end]
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
        terms = _BYTE_VALUES[part] * _power_table(_BASE, len(part))[:len(part)]
        sums = np.cumsum(terms, dtype=np.uint64)
        hashes.append(mix64((sums[closes] - sums[opens] + terms[opens])
                            * _power_table(inverse, len(part))[opens]))
        starts.append(opens + start)
    starts = np.concatenate(starts)
    out = np.concatenate(hashes), np.searchsorted(starts, begins)
    return (*out, starts) if positions else out


def hash_words(words: list[str], in_word: np.ndarray = BLANK_SEPARATED) -> np.ndarray:
    """The hashes that :func:`word_hashes` gives to these single words."""
    return word_hashes(pa.array(words, pa.string()), in_word)[0]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, in ascending order, of the runs of ``size`` words of one text.

    A shorter text has its whole sequence as one shingle; no words, no shingle.
    """
    n = min(size, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    runs = len(words) - n + 1
    total = np.full(runs, np.uint64(n))
    for i in range(n):
        total += words[i:i + runs] * _SHINGLE_FACTORS[i]
    return np.unique(mix64(total))
