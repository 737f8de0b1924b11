"""Benchmark passages in training text, also where some of their words were changed.

A plain n-gram match breaks at the first changed word.  A spaced seed compares only some of the words in
its span: whatever stands at the ignored positions, the hash is the same.  Hashes of all seeds of the
documents are joined with those of the benchmark, and around each hit the two word sequences are
laid side by side and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.corpus import documents, identified, written
from voltide.workspace import table_path

#: Positions that each seed compares.  Each ignores others: whichever three of `OVERLAP` words are changed, one seed stays intact somewhere.
SEEDS = ((0, 1, 2, 4, 5, 7), (0, 1, 3, 6, 7, 8), (0, 2, 3, 4, 8, 9), (0, 1, 5, 8, 9, 10))
#: One more for items of fewer words than `SHORT`, where a changed word may touch every place of the others.
SHORT_SEED, SHORT = (0, 1, 2, 3), 12
#: Words compared around a hit, and how many of them must be equal.
OVERLAP, MIN_EQUAL = 15, 12
#: Words to each side of a hit that a comparison may need.
AROUND = OVERLAP + max(map(max, SEEDS))
#: Words of an item that are looked up together.
BLOCK = 64
#: Seeds of a benchmark that is sent to every executor, about 24 bytes each; a larger one is joined by a shuffle.
MAX_SENT_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits in lower case."""
    return F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(table: DataFrame, keep: list[str], seeds: tuple = SEEDS) -> DataFrame:
    """One row per word position and seed that fits there: ``at`` (from 0) and ``seed``."""
    shortest = min(map(max, seeds))
    at = table.where(F.size("words") > shortest).select(*keep, "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1 - shortest)).alias("at"))
    hashes = [
        F.when(F.col("at") + max(seed) < F.size("words"), F.xxhash64(F.lit(k), *[F.get("words", F.col("at") + i) for i in seed]))
        for k, seed in enumerate(seeds)
    ]
    return at.select(*keep, "words", "at", F.explode(F.array(*hashes)).alias("seed")).where("seed IS NOT NULL")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``item_id``, ``word`` (where the overlap begins, from 0) and ``n_equal`` for each document and
    benchmark item that share a passage.

    An item shorter than the compared overlap must agree over its whole length, in the same proportion.  Among items of 8 to 11
    words, a few copies with two changed words have no intact seed and are missed.  Items of fewer than 8 words, and
    empty texts, match nothing.
    """
    items = benchmark.select("item_id", word_hashes(F.coalesce("text", F.lit(""))).alias("words")).where(F.size("words") > max(SEEDS[0])).distinct()
    items = written(items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words"), "benchmark-words")
    short = items.where(F.size("words") < SHORT)
    seeds = (*SEEDS, SHORT_SEED) if short.limit(1).count() else SEEDS
    places = _seeds(items, ["item"]).select("item", F.col("at").alias("item_at"), "seed")
    if seeds != SEEDS:
        places = places.union(_seeds(short, ["item"], seeds).select("item", "at", "seed")).distinct()
    places = written(places, "benchmark-seeds")
    texts = identified(docs).select("doc_id", "digest", word_hashes(F.col("text")).alias("words"))
    first = F.greatest(F.col("at") - AROUND, F.lit(0))
    found = _seeds(texts, ["doc_id", "digest"], seeds)
    if places.count() <= MAX_SENT_SEEDS:
        found, places = found.join(F.broadcast(places.select("seed").distinct()), "seed", "left_semi"), F.broadcast(places)
    hits = found.select("doc_id", "digest", "seed", "at", first.alias("first"), F.slice("words", first + 1, F.lit(2 * AROUND)).alias("near")).join(places, "seed")
    # Only the words around a hit are looked up, so that long items stay apart.
    begin = F.greatest(F.col("block") * BLOCK - AROUND, F.lit(0))
    blocks = items.select("item", "item_id", "words", F.explode(F.sequence(F.lit(0), F.floor((F.size("words") - 1) / BLOCK).cast("int"))).alias("block"))
    blocks = blocks.select("item", "item_id", "block", begin.alias("begin"), F.slice("words", begin + 1, F.lit(BLOCK + 2 * AROUND)).alias("item_words"), F.size("words").alias("item_size"))
    blocks = written(blocks, "benchmark-blocks")
    return _verified(hits.withColumn("block", F.floor(F.col("item_at") / BLOCK).cast("int")).join(blocks, ["item", "block"]))


def _verified(hits: DataFrame) -> DataFrame:
    # The item's words beside those of the document: position i of `near` meets position i + shift of the item's words.
    shift = F.col("item_at") - F.col("begin") - F.col("at") + F.col("first")
    hits = hits.withColumn("shift", shift).withColumn("side", F.transform("near", lambda w, i: F.when((i + F.col("shift") >= 0) & (w == F.get("item_words", i + F.col("shift"))), 1).otherwise(0)))
    width = F.least(F.lit(OVERLAP), F.col("item_size"))
    hits = hits.withColumns({"width": width, "hit": F.col("at") - F.col("first")})
    # Every window of that width that holds the first word of the hit.
    starts = F.sequence(F.greatest(F.col("hit") - F.col("width") + 1, F.lit(0)), F.col("hit"))
    best = F.array_max(F.transform(starts, lambda s: F.struct(F.aggregate(F.slice("side", s + 1, F.col("width")), F.lit(0), lambda a, b: a + b).alias("n_equal"), (-s).alias("s"))))
    hits = hits.withColumn("best", best).where(F.col("best.n_equal") * OVERLAP >= MIN_EQUAL * F.col("width"))
    return hits.groupBy("doc_id", "digest", "item_id").agg(
        F.max(F.struct(F.col("best.n_equal").alias("n_equal"), (F.col("best.s") - F.col("first")).alias("s"))).alias("best")
    ).select("doc_id", "digest", "item_id", (-F.col("best.s")).alias("word"), "best.n_equal")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that share a passage."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark"))).drop("digest")
