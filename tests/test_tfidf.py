"""TF-IDF features and the classifier on them."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from blotter.plans import text


def test_weights_follow_from_the_training_records(spark, sf0001):
    counts = {r[0]: dict(zip(r[1], r[2])) for r in text.hashed_term_counts(spark, sf0001).select("record_id", "buckets", "counts").collect()}
    rows = text.tfidf_text_features(spark, sf0001).collect()
    train = [r.record_id for r in rows if r.is_train]
    held = Counter(bucket for i in train for bucket in counts[i])
    assert 0.6 < len(train) / len(rows) < 0.8 and max(held.values()) > 100
    for r in rows:
        want = {bucket: n * math.log((len(train) + 1) / (held[bucket] + 1)) for bucket, n in counts[r.record_id].items() if held[bucket] >= 5}
        assert {b: w for b, w in zip(r.buckets, r.weights) if w} == pytest.approx({b: w for b, w in want.items() if w})
