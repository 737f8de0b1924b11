"""Packing documents into sequences of fixed length with little padding.

Documents are cut into full sequences and one remainder each.  How remainders share a sequence is
decided on their histogram: for the longest one left, a subset-sum table over bits finds the lengths that
fill the rest of the window closest, and the same mixture is used as often as the counts allow.  The
histogram has at most one entry per length, so the plan stays small however many documents there are.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.llm.corpus import documents, map_batches, written
from voltide.llm.tokens import tokenizer_file, word_ids

SEQUENCE = 2048
END = 1
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, part int, nth long"
PLAN = "length long, first long, last long, each long, sequence long, offset long"
#: Texts tokenized at a time.
BATCH = 256


def cut_documents(docs: DataFrame, definition: str, end: int = END, capacity: int = SEQUENCE, keep_ids: bool = True) -> DataFrame:
    """The pieces of every document, with their ids as unsigned little-endian 16-bit numbers if asked for.

    A document is its ids and ``end``, so that an empty or missing text is one piece of length 1.  ``part`` and ``nth``
    number the pieces of equal length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, part = word_ids(definition), Counter(), TaskContext.get().partitionId()
        schema = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("start", "length", "ids_crc32", "doc_tokens")], ("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64())])
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(), words.encode([t or "" for t in some.column(1).to_pylist()]), strict=True):
                    ids = np.append(ids, end).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start : start + capacity]
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece.astype("<u2").tobytes() if keep_ids else None, part, seen[len(piece)]))
                        seen[len(piece)] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECE)


def best_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length fill the room closest, given how many there are.

    Bit ``s`` of ``sums`` is set once lengths that add up to ``s`` are known.  Longer lengths go first, in
    lots of 1, 2, 4 ... copies, and the sums before each lot are kept to trace the best one back.
    """
    sums, limit, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left and not sums >> room:
            lot = min(lot, left)
            steps.append((length, lot, sums))
            sums |= (sums << lot * length) & limit
            left, lot = left - lot, 2 * lot
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, Counter()
    for length, lot, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += lot
            total -= lot * length
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go, by length and number among equal ones: rows of `PLAN`.

    Pieces ``first`` to ``last`` (exclusive) of a length go ``each`` to a sequence, from ``sequence`` on, the first of them
    at ``offset``.
    """
    left, used, rows, sequence = dict(histogram), Counter(), [], 0
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        mixture = best_filling(rest, capacity - longest)
        mixture[longest] += 1
        times = min(left[n] // k for n, k in mixture.items())
        offset = 0
        for n, k in sorted(mixture.items(), reverse=True):
            rows.append((n, used[n], used[n] + k * times, k, sequence, offset))
            offset += n * k
            used[n] += k * times
            left[n] -= k * times
            if not left[n]:
                del left[n]
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """The written pieces with ``sequence_id`` and ``offset``.  None of them may be longer than ``capacity``."""
    counts = written(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    # One row per length, of which there are `capacity` at most.
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(plan_sequences(histogram, capacity), PLAN)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    placed = pieces.join(counts.select("part", "length", before.alias("before")), ["part", "length"]).withColumn("number", F.col("before") + F.col("nth"))
    placed = placed.withColumnRenamed("length", "piece_length").join(
        F.broadcast(plan), (F.col("piece_length") == F.col("length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
    at = F.col("number") - F.col("first")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + at % F.col("each") * F.col("length")).alias("offset"), "ids")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id``, ``doc_ids`` and the joined ``ids`` of each sequence, unpadded; it holds at most as many pieces as tokens."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(inside.alias("p")).select("sequence_id", F.col("p.doc_id").alias("doc_ids"), F.unhex(F.array_join("p.ids", "")).alias("ids"))


def pack_documents(docs: DataFrame, definition: str, keep_ids: bool = True) -> DataFrame:
    return pack(written(cut_documents(docs, definition, keep_ids=keep_ids), "pieces"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(documents(spark, data_dir), tokenizer_file(), keep_ids=False).drop("ids")
