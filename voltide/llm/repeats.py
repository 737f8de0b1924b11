"""Repeated passages, removed everywhere but where they stand first.

The longest previous factor of a position is the longest string there that also starts earlier, and a byte goes
if it lies in such a factor of `LENGTH` bytes or more.  In suffix order all suffixes that begin with
the same `LENGTH` bytes are neighbours, and the smaller positions among them are the earlier matches.  So only
these neighbourhoods matter, not the order itself, and fingerprints of the first `LENGTH` bytes find them without
sorting all suffixes of a corpus in one array.

Nor does every position need to be looked at by itself.  Of the short strings in a window of `LENGTH` bytes the one with
the smallest hash is its anchor, and equal windows have equal anchors.  The windows of one anchor form a
block.  Where a whole block stands earlier, all of it is a repeat.  Only blocks that share their
anchor but differ elsewhere are cut out and looked at again with longer anchors, at last window by window.
"""

from __future__ import annotations


from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.llm.corpus import documents, identified, map_batches, written

LENGTH = 100
#: Bytes of the anchors, pass by pass; in the last one each window is a block.
ANCHORS = (40, 76, LENGTH)
#: Bytes of a long text that are looked at together.
CHUNK = 1 << 19
_AT = np.uint64((1 << 21) - 1)

#: A part of a text: ``origin`` is where it begins there, and ``bytes`` are compressed if fewer than ``n_bytes``.
PIECE = "doc_id long, version long, origin long, bytes binary, n_bytes long"
BLOCK = "anchor long, block long, doc_id long, version long, origin long, start long, size long, repeat boolean"
_random = np.random.default_rng(1)
_VALUES = _random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    powers = np.full(CHUNK + 8 * LENGTH, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any substrings of a piece of text, from sums over its beginnings."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _DOWN[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[start + size] - self.sums[start]) * _UP[start])

    def all(self, size: int) -> np.ndarray:
        sums = self.sums[size:] - self.sums[: len(self.sums) - size]
        return _mixed(sums * _UP[: len(sums)])


def blocks(texts: list[bytes], anchor: int = ANCHORS[0]) -> tuple[np.ndarray, ...]:
    """Anchor hash, block hash, text number, start in the text and size of each block; a text shorter than a window has none."""
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))
    text, begins = np.repeat(np.arange(len(texts), dtype=np.int32), sizes), np.cumsum(sizes) - sizes
    found = [tuple(np.zeros(0, np.int64) for _ in range(5))]
    width = LENGTH - anchor + 1
    for begin in range(0, max(0, len(data) - LENGTH + 1), CHUNK):
        hashes = Hashes(data[begin : begin + CHUNK + LENGTH - 1])
        anchors = hashes.all(anchor)
        # The smallest hash of each window, with its place in the lower bits: the first one where several are equal.
        least, span = (anchors & ~_AT) | np.arange(len(anchors), dtype=np.uint64), 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: span - width], least[width - span :])
        at = (least & _AT).astype(np.int64)
        of = text[begin : begin + len(at)]
        inside = of == text[begin + LENGTH - 1 : begin + LENGTH - 1 + len(at)]
        first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (of[1:] != of[:-1]) | (inside[1:] != inside[:-1])))
        size = (np.diff(first, append=len(at)) + LENGTH - 1)[inside[first]]
        first = first[inside[first]]
        at, of = at[first], of[first]
        whole = hashes.of(first, size) ^ _mixed((size * 256 + at - first).astype(np.uint64))
        found.append((anchors[at].view(np.int64), whole.view(np.int64), of, first + begin - begins[of], size))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as separate runs; intervals that touch become one."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, start[1:] > reach[:-1])) if len(start) else np.zeros(0, np.int64)
    return start[new], reach[np.append(new[1:], len(start)) - 1] if len(start) else start


def _first_of_equal(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Blocks of one partition: the first of equal ones, and the others as repeats already, joined into runs."""
    anchor, block, doc, version, origin, start, size = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((start, version, doc, block, anchor))
    anchor, block, doc, version, origin, start, size = (c[order] for c in (anchor, block, doc, version, origin, start, size))
    same = np.zeros(len(anchor), bool)
    same[1:] = (anchor[1:] == anchor[:-1]) & (block[1:] == block[:-1])
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(anchor))))
    again = same & ((doc != doc[first]) | (version != version[first]) | (start != start[first]))
    yield _batch(False, *(c[~same] for c in (anchor, block, doc, version, origin, start, size)))
    # Runs within each text, on a line where the texts lie one after another.
    order = np.lexsort((start[again], version[again], doc[again]))
    doc, version, origin, start, size = (c[again][order] for c in (doc, version, origin, start, size))
    if len(doc):
        line = start + np.cumsum(np.append(False, (np.diff(doc) != 0) | (np.diff(version) != 0))) * np.int64(1 << 40)
        starts, ends = merged(line, line + size)
        at = np.searchsorted(line, starts)
        key = _mixed(starts.astype(np.uint64)).view(np.int64)
        yield _batch(True, key, key, doc[at], version[at], origin[at], start[at], ends - starts)


def _batch(repeat: bool, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.full(len(columns[0]), repeat))], names=[c.split()[0] for c in BLOCK.split(", ")])


def _opened(data: bytes, size: int) -> bytes:
    return data if len(data) == size else pa.decompress(data, size, "zstd", asbytes=True)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces in their shorter form, for a shuffle."""
    for batch in batches:
        short = [min(data, pa.compress(data, "zstd", asbytes=True), key=len) for data in batch.column("bytes").to_pylist()]
        yield batch.set_column(3, "bytes", pa.array(short, pa.binary()))


def _blocks_of(pieces: DataFrame, anchor: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            names = [batch.column(i).to_numpy() for i in range(3)]
            texts = list(map(_opened, batch.column("bytes").to_pylist(), batch.column("n_bytes").to_pylist()))
            anchors, block, of, start, size = blocks(texts, anchor)
            doc, version, origin = (x[of] for x in names)
            found.append((anchors, block, doc, version, origin, start + origin, size))
        if found:
            yield from _first_of_equal(found)

    return map_batches(pieces, find, BLOCK)


def _cut_out(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The parts of the pieces that ``places`` names by ``start`` and ``size``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, version, origin, data, size, starts, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = _opened(data, size)
                rows += [(doc, version, start, data[start - origin : start - origin + n], n) for start, n in zip(starts, sizes, strict=True)]
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=[c.split()[0] for c in PIECE.split(", ")])

    keys = ["doc_id", "version", "origin"]
    listed = places.groupBy(*keys).agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    return map_batches(pieces.join(listed, keys), cut, PIECE)


def _judged(table: DataFrame) -> DataFrame:
    """Mark repeats among blocks of all partitions, and keep those and blocks whose anchor has others.

    Each partition sends a block once, so no anchor gathers more of them than there are partitions and versions.
    """
    by_anchor = Window.partitionBy("anchor").orderBy("block", "doc_id", "version", "start")
    whole = by_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("doc_id", "version", "start")
    table = table.withColumns({
        "again": (F.lag("block").over(by_anchor) == F.col("block")) & (F.lag(place).over(by_anchor) != place),
        "others": F.first("block").over(whole) != F.last("block").over(whole),
    })
    repeat = F.col("repeat") | F.coalesce("again", F.lit(False))
    return table.select("doc_id", "version", "origin", "start", "size", repeat.alias("repeat"), "others").where("repeat OR others").drop("others")


def _texts(docs: DataFrame) -> DataFrame:
    """Whole texts as pieces.  A missing ``doc_id`` is the smallest number, and ``version`` tells different texts of one id apart."""
    table = identified(docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))))
    data = F.col("text").cast("binary")
    return table.select("doc_id", F.col("digest").alias("version"), F.lit(0).cast("long").alias("origin"), data.alias("bytes"), F.length(data).cast("long").alias("n_bytes"))


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``start`` and ``size`` of byte ranges that repeat earlier text.  Ranges can overlap.

    Texts come in the order of ``doc_id``, and different texts of one id in that of their hashes.  Rows with the same
    id and text are one text.
    """
    pieces, repeats = _texts(docs), []
    for anchor in ANCHORS:
        found = written(_judged(_blocks_of(pieces, anchor)), "blocks")
        repeats.append(found.where("repeat").select("doc_id", "version", "start", "size"))
        if anchor < LENGTH:
            whole = map_batches(pieces, _compressed, PIECE) if anchor == ANCHORS[0] else pieces
            pieces = written(_cut_out(whole, found.where("NOT repeat")), "open-blocks")
    return reduce(DataFrame.union, repeats)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left, of each row."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data, size, starts, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = _opened(data, size)
                start = np.array(starts or [], np.int64)
                runs = list(zip(*merged(start, start + np.array(sizes or [], np.int64)), strict=True))
                edges = [0, *(int(x) for run in runs for x in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((None if doc == -(2**63) else doc, len(text), len(text) - len(kept), len(runs), kept))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 5, kinds, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    repeats = find_repeats(docs).groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    texts = map_batches(_texts(docs), _compressed, PIECE).join(repeats, ["doc_id", "version"], "left").select("doc_id", "bytes", "n_bytes", "starts", "sizes")
    return map_batches(texts, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return without_repeats(documents(spark, data_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
