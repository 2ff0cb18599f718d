"""Mix the sources of a corpus by temperature, within a limit on repetition.

A source's share of all words is raised to an exponent between 0 and 1, which
lifts small sources against large ones. The exponent is found by bisection. The
resulting weights are realised by whole passes over each source, and a part of
one more pass: the source's documents are dealt into blocks, the blocks are
permuted, and they are taken until the source's budget of words is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import ensure_checkpoint_dir
from blotter.sources.tables import table_path

BLOCK_WORDS = 100_000
#: In so many parts the rows of a source are joined with its plan.
JOIN_PARTS = 64


def mixing_exponent(sources: DataFrame, max_repeats: float | None = None,
                    min_entropy: float | None = None, steps: int = 4) -> float:
    """The exponent for ``sources``, which has a row with ``words`` for each source.

    With ``max_repeats``, the smallest exponent at which no source is repeated
    more than so many times as often as the least repeated one. With
    ``min_entropy`` (in nats), the largest exponent at which the weights have
    that entropy; 0, equal weights, if none has. Each step tries 15 exponents in one
    aggregation and goes on between the two that enclose the target.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    low, high = 0.0, 1.0
    logs = sources.select(F.log("words").alias("log_words"))
    top = logs.agg(F.max("log_words")).first()[0] or 0.0
    for _ in range(steps):
        tries = [low + (high - low) * i / 16 for i in range(17)]
        power = F.exp(F.col("e") * (F.col("log_words") - top))
        rows = (logs.select(F.explode(F.array(*map(F.lit, tries))).alias("e"), "log_words")
                .groupBy("e").agg(F.sum(power).alias("z"), F.sum(power * F.col("e") * (F.col("log_words") - top)).alias("s"),
                                  F.exp((1 - F.first("e")) * (top - F.min("log_words"))).alias("repeats"))
                .select("e", "repeats", (F.log("z") - F.col("s") / F.col("z")).alias("entropy")).collect())
        # Repetition and entropy both fall as the exponent rises.
        over = [r.e for r in rows if (r.repeats > max_repeats if max_repeats is not None else r.entropy >= min_entropy)]
        low = max(over, default=low)
        high = min((e for e in tries if e > low), default=high)
    return high if max_repeats is not None else low


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: float | None = 2.0, min_entropy: float | None = None,
                budget_words: float | None = None, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The reading list of a mixture: one row for each time that a document is read.

    Columns: ``id_col``, ``source_col``, n_words (at least 1), weight (the source's
    share of the mixture), epoch (from 1) and place, a random key; sorting by epoch
    and place gives every pass an order of its own. ``budget_words`` is the size
    of the mixture; by default it is the smallest at which every document is
    read at least once. A null source counts as the empty name. Rows with a
    null id are left out, and rows that repeat an id count once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                     F.greatest(F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)), F.lit(1))
                     .cast("long").alias("n_words"))
             .groupBy("id").agg(F.max("source").alias("source"), F.max("n_words").alias("n_words")).checkpoint())
    sources = sized.groupBy("source").agg(F.sum("n_words").alias("words")).checkpoint()
    exponent = mixing_exponent(sources, None if min_entropy is not None else max_repeats, min_entropy)
    total, top = sources.agg(F.sum(F.pow("words", F.lit(exponent))), F.max("words")).first()
    if total is None:
        total, top = 1.0, 1
    budget = budget_words if budget_words is not None else total * top ** (1 - exponent)
    weight = F.pow("words", F.lit(exponent)) / total
    # Rounding must not cost the least repeated source a document.
    passes = weight * budget / F.col("words") + 1e-9
    plan = sources.select("source", weight.alias("weight"), F.floor(passes).alias("whole"),
                          ((passes - F.floor(passes)) * F.col("words")).alias("left_over"),
                          F.ceil(F.col("words") / block_words).alias("blocks"))

    # A block holds about as many words in every source, so a large source is
    # spread over many blocks, and only sums of blocks are put in order.
    # The rows of one source are joined in many tasks, each with its own copy of the plan.
    plan = plan.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))))
    parted = sized.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(JOIN_PARTS)).cast("int"))
    dealt = parted.join(plan, ["source", "part"]).drop("part").withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), "blocks"))
    in_order = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed + 1)), "block")
    blocks = (dealt.groupBy("source", "block").agg(F.sum("n_words").alias("block_sum"))
              .withColumn("before", F.sum("block_sum").over(in_order) - F.col("block_sum")))
    within = Window.partitionBy("source", "block").orderBy(F.xxhash64("id", F.lit(seed + 2)), "id")
    taken = (dealt.join(blocks, ["source", "block"])
             .withColumn("until", F.col("before") + F.sum("n_words").over(within))
             .withColumn("epochs", F.col("whole") + (F.col("until") <= F.col("left_over")).cast("long")))
    return (taken.where("epochs > 0")
            .select("id", "source", "n_words", "weight", F.explode(F.expr("sequence(1, epochs)")).alias("epoch"))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "n_words", "weight", "epoch",
                    F.xxhash64("id", "epoch", F.lit(seed + 3)).alias("place")))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`mix_sources` of all documents."""
    return mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
