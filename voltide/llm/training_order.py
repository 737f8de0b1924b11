"""Token sequences on disk in the order of training.

A keyed permutation gives each sequence its place in a shuffled epoch.  It is a Feistel network over the
smallest even number of bits that holds all indexes; a result outside the range is encrypted again until it
falls inside.  No table of the permutation is needed, and any place can be computed from the key.
Shards hold consecutive places in records of equal size, so a reader resumes at a byte offset.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.llm.corpus import documents, map_batches, written
from voltide.llm.tokens import tokenizer_file, word_ids
from voltide.workspace import shared_root

SEQUENCE = 1024
END = 1
SHARD = 4096
KEY = 0x5EED_0F_0DDE4
ROUNDS = 6
BATCH = 256


def permuted(index: np.ndarray, size: int, key: int = KEY) -> np.ndarray:
    """The place of each index below ``size``; a bijection on that range for every key."""
    half = max(1, ((max(size, 2) - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = [np.uint64((key * (2 * r + 3) + r * 0x9E3779B97F4A7C15) % 2**64) for r in range(ROUNDS)]

    def encrypt(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0xFF51AFD7ED558CCD)
            mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) & mask)
        return (left << np.uint64(half)) | right

    places = encrypt(np.asarray(index, np.uint64))
    while (outside := places >= size).any():
        places[outside] = encrypt(places[outside])
    return places.astype(np.int64)


def token_stream(docs: DataFrame, definition: str, length: int = SEQUENCE, end: int = END) -> DataFrame:
    """The documents of each partition as one stream of tokens, cut into sequences.

    Each document is followed by ``end``, which also fills up a partition's last sequence.  ``packed`` holds unsigned
    little-endian 16-bit numbers, compressed (see ``unpacked``), and ``doc_ids`` the documents that the sequence has tokens of.
    A tokenizer with more ids than that is an error.
    """
    if word_ids(definition).tokenizer.get_vocab_size() > 2**16:
        raise ValueError("shards hold 16-bit ids, and the tokenizer has more")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, nth = word_ids(definition), TaskContext.get().partitionId(), 0
        stream, owners = np.zeros(0, "<u2"), np.zeros(0, np.int64)
        names: list[int | None] = []  # of the documents in the stream

        def sequences(n: int) -> pa.RecordBatch:
            cuts = [slice(i * length, (i + 1) * length) for i in range(n)]
            ids = [stream[cut].tobytes() for cut in cuts]
            rows = [(part, nth + i, zlib.compress(ids[i], 1), zlib.crc32(ids[i]), [names[k] for k in np.unique(owners[cut])]) for i, cut in enumerate(cuts)]
            kinds = [pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["part", "nth", "packed", "ids_crc32", "doc_ids"])

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                ids = [np.append(x, end) for x in words.encode([t or "" for t in some.column(1).to_pylist()])]
                owners = np.concatenate([owners, np.repeat(np.arange(len(ids)) + len(names), [len(x) for x in ids])])
                stream = np.concatenate([stream, *ids]).astype("<u2")
                names += some.column(0).to_pylist()
                if n := len(stream) // length:
                    yield sequences(n)
                    nth, stream, owners = nth + n, stream[n * length :], owners[n * length :]
                first = int(owners[0]) if len(owners) else len(names)
                names, owners = names[first:], owners - first
        if len(stream):
            stream = np.concatenate([stream, np.full(length - len(stream), end, "<u2")])
            yield sequences(1)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, "part int, nth long, packed binary, ids_crc32 long, doc_ids array<long>")


def unpacked(table: DataFrame) -> DataFrame:
    """The table with the column ``ids`` in place of ``packed``."""
    rest = [f for f in table.schema.fields if f.name != "packed"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([zlib.decompress(x) for x in batch.column("packed").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in rest], ids], names=[*[f.name for f in rest], "ids"])

    return map_batches(table, unpack, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest) + ", ids binary")


def in_training_order(sequences: DataFrame, key: int = KEY, shard: int = SHARD) -> DataFrame:
    """The written sequences with ``slot``, their place in the epoch, and its ``shard`` and ``record`` there."""
    counts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    # One row per partition.
    counts = counts.withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n")
    size = sequences.count()

    @F.pandas_udf("long")
    def place(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size, key))

    slots = sequences.join(F.broadcast(counts), "part").withColumn("slot", place(F.col("before") + F.col("nth"))).drop("part", "nth", "before")
    return slots.withColumns({"shard": F.floor(F.col("slot") / shard), "record": F.col("slot") % shard})


def write_shards(ordered: DataFrame, path: str) -> None:
    """One file per shard, in a folder ``shard=N``: records in order, each the sequence's 16-bit ids and a 16-bit zero.

    The text writer puts down the bytes as they are.  A record's last byte is the separator that it adds, so
    record ``r`` begins at ``r`` times the record's size.
    """
    record = F.concat("ids", F.unhex(F.lit("00"))).cast("string").alias("record_bytes")
    ranges = ordered.select("shard", "record", "packed").repartitionByRange("shard").sortWithinPartitions("shard", "record")
    unpacked(ranges).select("shard", record).write.partitionBy("shard").option("lineSep", "\0").option("compression", "none").text(path)


def training_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards in training order; return where each sequence lies and whose tokens it holds."""
    stream = written(token_stream(documents(spark, data_dir), tokenizer_file()), "token-stream")
    ordered = in_training_order(stream)
    path = f"{shared_root(spark)}/voltide/llm/shards-{uuid.uuid4().hex}"
    write_shards(ordered, path)
    stride = 2 * SEQUENCE + 2
    return ordered.select("slot", "shard", (F.col("record") * stride).alias("byte_offset"), "ids_crc32", "doc_ids", F.lit(path).alias("path"))
