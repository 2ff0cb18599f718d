"""Sampled segmentations come up as often as their share of the weight of all segmentations."""

from __future__ import annotations

import os

import numpy as np
import pytest

from blotter.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no vocabulary")


@pytest.fixture(scope="module")
def vocabulary():
    with open(MODEL, "rb") as file:
        return pieces.Vocabulary(file.read())


def _weight(vocabulary, piece: str) -> float:
    chars, _ = pieces._code_points([piece])
    weight = vocabulary.find(pieces._Hashes(chars).of(np.array([0]), len(chars)))[1][0]
    return weight or (pieces._BYTE_WEIGHT if len(piece) == 1 else 0.0)


def _draws(vocabulary, text: str, n: int) -> list[tuple[str, ...]]:
    found = pieces.sample_pieces([text] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919), vocabulary)
    return [tuple(vocabulary.bytes_of[i].decode("latin-1") for i in ids) for ids in found]


def test_draws_follow_the_weights(vocabulary):
    def ways(text):
        yield from [()] if not text else ((text[:i], *rest) for i in range(1, len(text) + 1)
                                          if _weight(vocabulary, text[:i]) for rest in ways(text[i:]))

    weights = {way: np.prod([_weight(vocabulary, piece) for piece in way]) for way in ways(" there")}
    got, n = _draws(vocabulary, "there", 20_000), 20_000
    for way, weight in weights.items():
        share = weight / sum(weights.values())
        assert abs(got.count(way) / n - share) < 5 * np.sqrt(share * (1 - share) / n) + 1e-9


@pytest.mark.parametrize("text", ["international" * 9, "thestation" * 400])
def test_long_runs_are_one_lattice(vocabulary, text):
    """At every place of a long run, a piece ends as often as the sums over all paths say."""
    run, n = " " + text, 1500 if len(text) < 1000 else 60
    piece = {run[i:j]: 0.0 for i in range(min(len(run), 40)) for j in range(i + 1, min(len(run), i + vocabulary.longest) + 1)}
    piece = {x: _weight(vocabulary, x) for x in piece}
    ahead, back = np.full(len(run) + 1, -np.inf), np.full(len(run) + 1, -np.inf)
    ahead[0] = back[-1] = 0
    steps = [(i, j, np.log(piece[run[i:j]])) for i in range(len(run)) for j in range(i + 1, min(len(run), i + vocabulary.longest) + 1)
             if piece.get(run[i:j])]
    for i, j, weight in steps:
        ahead[j] = np.logaddexp(ahead[j], ahead[i] + weight)
    for i, j, weight in reversed(steps):
        back[i] = np.logaddexp(back[i], back[j] + weight)
    share = np.exp(ahead + back - ahead[-1])
    ends = np.zeros(len(run) + 1)
    for way in _draws(vocabulary, text, n):
        assert "".join(way) == run
        ends[np.cumsum([0, *map(len, way)])] += 1
    if len(text) < 1000:
        assert (np.abs(ends / n - share) < 5.5 * np.sqrt(share * (1 - np.minimum(share, 1)) / n) + 0.005).all()
    # The word repeats, so its places can be taken together.
    word = len(text) // text.count(text[:10])
    ends, share = (x[1:len(text) + 1].reshape(-1, word).mean(axis=0) for x in (ends / n, share))
    assert np.abs(ends - share).max() < 0.02


def test_long_runs_in_other_scripts(vocabulary):
    texts = ["日本語のながい文章" * 700, "https://example.org/" + "a%20b/" * 900, "é" * 5000]
    found = pieces.sample_pieces(texts, np.arange(3, dtype=np.uint64), vocabulary)
    assert [vocabulary.decode(ids.tolist()) for ids in found] == texts
