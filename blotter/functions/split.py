"""Reproducible splits keyed by record, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, seed: int = 100, buckets: int = 100) -> Column:
    """Bucket of ``key``: the first 8 hex digits of md5('<seed>:<key>') mod ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def is_train(key: Column, seed: int = 100, train_percent: int = 70) -> Column:
    """True for the training part of a ``train_percent`` split."""
    return md5_bucket(key, seed) < train_percent


def fold_of(key: Column, folds: int = 5, seed: int = 7) -> Column:
    """Cross-validation fold 0 .. ``folds`` - 1 of a record, fixed by its key."""
    digest = F.md5(F.concat(F.lit(f"fold{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % folds).cast("int")
