"""License notices in text, found by an exact set-similarity join with templates.

Texts are cut into blocks: their lines, long lines in overlapping windows, and
windows over the whole text that cross a line break, as notices are often wrapped.
A block meets a template if it holds at least a given share of the template's
words. The words are ordered by how many blocks of the corpus hold them, rarest
first. A block that meets the threshold must then share a word with the short
rare beginning of the template (prefix filter), must be long enough (length
filter), and must have enough of the template's words left from the shared one on
(position filter). Only blocks that pass are compared in full, and none is missed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import ALPHANUMERIC, hash_words, small_batches, text_bytes, word_hashes
from blotter.sources.tables import table_path

#: Two or three words that name a license wherever they stand in this order.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices of common licenses, with a label for each. Words in parentheses
#: tell a license from others and must stand together, in this order.
TEMPLATES = [
    ("mit", "released under the (mit license)"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the (apache license) version 2 0"),
    ("gpl", "this work is licensed under the (gnu general public license) version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the (gnu general public license)"),
    ("cc-by-nc", "licensed under (cc by nc) 4 0"),
    ("cc-by-nd", "licensed under (cc by nd) 4 0"),
    ("cc-by-sa", "licensed under (cc by sa) 4 0"),
    ("cc-by", "licensed under (cc by) 4 0"),
    ("cc-by-nc", "this work is licensed under a (creative commons attribution noncommercial) 4 0 international license"),
    ("cc-by-nd", "this work is licensed under a (creative commons attribution noderivatives) 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a (creative commons attribution sharealike) 4 0 international license"),
    ("cc-by", "this work is licensed under a (creative commons attribution) 4 0 international license"),
    ("bsd", "released under the (bsd license)"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the (mozilla public license) v 2 0"),
]

#: The least length of a window; windows overlap by half.
BLOCK_WORDS = 64


def window_words(templates: list[tuple[str, str]]) -> int:
    """The length of windows of which one holds any notice whole, with a quarter of other words in it."""
    longest = max((len(hash_text(text)) for _, text in templates), default=0)
    return max(BLOCK_WORDS, 2 * (longest + longest // 4))


def hash_text(text: str) -> np.ndarray:
    """The hashes of the words of one text."""
    return word_hashes(pa.array([text], pa.string()), ALPHANUMERIC)[0]


def _places(words: np.ndarray, begins: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand together within one text."""
    at = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[words[at + i] == phrase[i]]
    return at[at + len(phrase) <= begins[np.searchsorted(begins, at, side="right")]]


def _windows(edges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of overlapping windows over each part; ``edges`` are where parts begin, and the end."""
    half = length // 2
    each = np.maximum(1, -(-(np.diff(edges) - half) // half))
    first = np.repeat(edges[:-1], each) + half * _count_up(each)
    return first, np.minimum(first + length, np.repeat(edges[1:], each))


def _count_up(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 and on for each group of these sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class _Blocks:
    """All blocks of a batch of texts: where they begin and end, and the known words that each holds."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray, rank: np.ndarray, length: int):
        self.words, self.begins, starts = word_hashes(texts, ALPHANUMERIC, positions=True)
        breaks = np.flatnonzero(text_bytes(texts)[0] == 0x0A)
        lines = np.unique(np.concatenate([self.begins, np.searchsorted(starts, breaks)]))
        first, end = _windows(lines, length)
        over, over_end = _windows(np.unique(self.begins), length)
        # A window within one line adds nothing to the blocks of that line.
        crosses = np.searchsorted(lines, over, side="right") < np.searchsorted(lines, over_end - 1, side="right")
        self.first, self.end = np.append(first, over[crosses]), np.append(end, over_end[crosses])

        place = np.minimum(np.searchsorted(vocabulary, self.words), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[place] == self.words)
        low, high = np.searchsorted(known, self.first), np.searchsorted(known, self.end)
        inside = known[np.repeat(low, high - low) + _count_up(high - low)]
        held = np.unique(np.repeat(np.arange(len(low)), high - low) * len(vocabulary) + rank[place[inside]])
        #: Block and word of every distinct word in a block, in the order of ``rank``.
        self.block, self.word = np.divmod(held, len(vocabulary))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                  templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """License evidence in every row of ``docs``.

    Columns: ``id_col``, n_words, n_base (places of ``phrases``), first_word and
    last_word (the smallest and largest of these places), base_labels, labels
    (with those of templates), score (the highest containment of a template, 1
    where a phrase stands) and blocks: start, n_words, label and containment of
    every block that holds at least ``threshold`` of a template's words, and those in
    parentheses together. Words are runs of letters and digits, with A-Z in lower
    case. A null text is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = [np.unique(hash_text(text)) for _, text in templates]
    length = window_words(templates)
    vocabulary = np.unique(np.concatenate(sets))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, as_is = np.zeros(len(vocabulary), np.int64), np.arange(len(vocabulary))
        for batch in small_batches(batches, 1):
            total += np.bincount(_Blocks(batch.column(1), vocabulary, as_is, length).word, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(as_is), pa.array(total)], ["word", "blocks"])

    # One row for each word of the templates, whatever the size of the corpus.
    frequency = {r.word: r.blocks for r in texts.select("id", "text").mapInArrow(count, "word long, blocks long")
                 .groupBy("word").agg(F.sum("blocks").alias("blocks")).collect()}
    order = np.argsort([frequency.get(i, 0) for i in range(len(vocabulary))], kind="stable")
    rank = np.empty(len(vocabulary), np.int64)
    rank[order] = np.arange(len(vocabulary))
    ordered = [np.sort(rank[np.searchsorted(vocabulary, x)]) for x in sets]
    sizes = np.array([len(x) for x in ordered])
    needed = np.array([math.ceil(threshold * n - 1e-9) for n in sizes])
    holds = np.zeros((len(sets), len(vocabulary)), bool)
    for number, x in enumerate(ordered):
        holds[number, x] = True
    # The index: word, template and the word's position in it, for the rare beginning of each template.
    index = np.array(sorted((word, number, position) for number, x in enumerate(ordered)
                            for position, word in enumerate(x[:len(x) - needed[number] + 1])), np.int64).reshape(-1, 3).T
    named = [(hash_words(phrase.split(), ALPHANUMERIC), label) for phrase, label in phrases.items()]
    marks = {number: hash_text(mark[1]) for number, (_, text) in enumerate(templates) if (mark := re.search(r"\((.+?)\)", text))}

    def meet(blocks: _Blocks) -> Iterator[tuple[int, int, int]]:
        """Block, template, and number of shared words of every pair that meets the threshold."""
        n_known = np.bincount(blocks.block, minlength=len(blocks.first))
        opens = np.cumsum(n_known) - n_known
        low, high = (np.searchsorted(index[0], blocks.word, side=side) for side in ("left", "right"))
        at = np.repeat(np.arange(len(low)), high - low)
        entry = np.repeat(low, high - low) + _count_up(high - low)
        # Words come in order, so the first one found of each pair is the rarest that both share.
        pairs, found = np.unique(blocks.block[at] * len(sets) + index[1][entry], return_index=True)
        block, template = np.divmod(pairs, len(sets))
        left_in_block = n_known[block] - (at[found] - opens[block])
        left_in_template = sizes[template] - index[2][entry[found]]
        possible = np.minimum(left_in_block, left_in_template) >= needed[template]
        for number, phrase in marks.items():
            mine = np.flatnonzero(possible & (template == number))
            if len(mine):
                places = _places(blocks.words, blocks.begins, phrase)
                possible[mine] = (np.searchsorted(places, blocks.first[block[mine]])
                                  < np.searchsorted(places, blocks.end[block[mine]] - len(phrase), side="right"))
        for i, number in zip(block[possible].tolist(), template[possible].tolist()):
            shared = int(holds[number, blocks.word[opens[i]:opens[i] + n_known[i]]].sum())
            if shared >= needed[number]:
                yield i, number, shared

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            blocks = _Blocks(batch.column(1), vocabulary, rank, length)
            begins = blocks.begins
            places, base, met = ([[] for _ in range(batch.num_rows)] for _ in range(3))
            for phrase, label in named:
                at = _places(blocks.words, begins, phrase)
                for text, place in zip(np.searchsorted(begins, at, side="right") - 1, at):
                    places[text].append(int(place - begins[text]))
                    base[text].append(label)
            # Each block gets the label of the template of which it holds the most words: terms of a
            # license that are added to those of another make a longer notice.
            best: dict[int, tuple[int, float, str]] = {}
            for i, number, shared in meet(blocks):
                best[i] = max(best.get(i, (0, 0.0, "")), (shared, shared / int(sizes[number]), templates[number][0]))
            for i, (_, share, label) in best.items():
                text = int(np.searchsorted(begins, blocks.first[i], side="right")) - 1
                met[text].append({"start": int(blocks.first[i] - begins[text]), "n_words": int(blocks.end[i] - blocks.first[i]),
                                  "label": label, "containment": share})
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(begins)), pa.array([len(x) for x in places], pa.int64()),
                pa.array([min(x, default=None) for x in places], pa.int64()),
                pa.array([max(x, default=None) for x in places], pa.int64()),
                pa.array([",".join(sorted(set(x))) for x in base], pa.string()),
                pa.array([",".join(sorted({*x, *(m["label"] for m in y)})) for x, y in zip(base, met)], pa.string()),
                pa.array([1.0 if x else max((m["containment"] for m in y), default=0.0) for x, y in zip(places, met)], pa.float64()),
                pa.array([sorted(x, key=lambda m: (m["start"], m["n_words"])) for x in met], pa.list_(pa.struct(
                    [("start", pa.int64()), ("n_words", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])))],
                [id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(read, f"`{id_col}` {kind}, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double, "
                                  "blocks array<struct<start: long, n_words: long, label: string, containment: double>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`scan_licenses` of all documents."""
    return scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
