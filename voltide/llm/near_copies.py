"""Near copies by SimHash: texts whose fingerprints differ in a few bits, in groups.

A fingerprint has a bit set where more than half of the text's shingle hashes have it.  Two bits touch at most
two of its four segments, so fingerprints within two bits agree in the other two.  Tables by every two segments tell
which fingerprints have such a partner at all; most have none and are done.

Partners in one table may be many, so they are not compared in pairs.  Instead each is listed under every value in the
small balls around its segments: itself and, segment by segment, all values one bit away, with the other segments as
they are.  Two fingerprints differ in at most two bits exactly if they share such a value.  A star from the smallest
fingerprint under a value, each link verified over the complete distance, joins them with one row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.corpus import documents, identified, map_batches, written

SHINGLE = 3
SEGMENTS, SEGMENT_BITS = 4, 16
MAX_DISTANCE = 2
#: Shingles hashed at a time, so that memory follows neither the text nor the table.
BLOCK = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash over the XXH64 hashes (seed 42) of all word shingles; 0 for a text without words.

    Words stand between ASCII white space, with A to Z in lower case.  A text with fewer words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    n, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        some = words[at : at + BLOCK + width - 1]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*[some[i:] for i in range(width)]))), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``digest`` and ``print``, the fingerprint as a signed number; a missing text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), pa.array(prints)], names=["doc_id", "digest", "print"])

    table = identified(docs)
    return map_batches(table, compute, f"doc_id {table.schema['doc_id'].dataType.simpleString()}, digest long, print long")


def _long(bits: int) -> Column:
    """The 64 bits as a signed number."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits)


def with_partners(prints: DataFrame) -> DataFrame:
    """The distinct fingerprints that agree with another in all but `MAX_DISTANCE` segments."""
    segments = [((1 << SEGMENT_BITS) - 1) << (s * SEGMENT_BITS) for s in range(SEGMENTS)]
    keys = [F.col("print").bitwiseAND(_long(sum(some))) for some in combinations(segments, SEGMENTS - MAX_DISTANCE)]
    tables = prints.select("print", F.posexplode(F.array(*keys)).alias("table", "key"))
    shared = tables.groupBy("table", "key").agg(F.min("print").alias("least"), F.max("print").alias("most")).where("least < most")
    return tables.join(shared, ["table", "key"]).select("print").distinct()


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` of distinct fingerprints that connect all those within `MAX_DISTANCE` bits of each other."""
    # Few bytes grow into many rows here, so they are first dealt over all tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = written(with_partners(prints.repartition(tasks, "print")), "partners").repartition(tasks, "print")
    balls = [F.col("print")] + [F.col("print").bitwiseXOR(_long(1 << bit)) for bit in range(SEGMENTS * SEGMENT_BITS)]
    index = near.select("print", F.explode(F.array(*balls)).alias("value"))
    stars = index.groupBy("value").agg(F.min("print").alias("b"), F.max("print").alias("last")).where("b < last")
    linked = index.join(stars, "value").where(F.col("print") > F.col("b")).select(F.col("print").alias("a"), "b")
    return linked.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of the edges ``a`` > ``b``.

    Each round hangs all neighbours of a node on the smallest of them, first the larger ones and then the
    smaller ones, until every node hangs on its root.  Rounds grow with the logarithm of the longest chain.
    """
    edges, before = written(edges, "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        small = large.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").union(least.select("node", "m"))
        edges = written(small.distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state


def near_copies(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``digest``, ``print``, its group's ``root`` and ``component_id``, the group's smallest ``doc_id``, for every row.

    Rows without an id are grouped like others; a group in which no row has one has no ``component_id``.
    """
    table = written(fingerprints(docs, shingle), "fingerprints")
    first = table.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = components(links(first.select("print")))
    roots = written(first.join(groups, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root")), "fingerprint-roots")
    named = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return table.join(roots.select("print", "root").join(named, "root"), "print")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``digest`` of one row of each group: the one with the smallest id."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    return near_copies(docs, shingle).groupBy("root").agg(F.min(row).alias("row")).select("row.doc_id", "row.digest")


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_copies(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
