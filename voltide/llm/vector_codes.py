"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry in the part's codebook.

Codebooks are fitted in rounds of assigning all parts to their nearest entries and moving entries to the means of their
parts.  Most parts keep their entry, and a bound shows it without looking at the others.  When all entries are
compared, the distance to the second nearest is kept as a lower bound, stamped with the round.  Later the bound is lowered
by how far any other entry has really moved since that round, from the codebooks of all rounds.  Entries wander
back and forth, so this is less than the sum of their steps.  Only parts that aren't closer to their entry than the
bound are compared again.

All numbers are integers, so codes, codebooks and errors are exact and don't depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.corpus import map_batches, written
from voltide.workspace import table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Scaled components must be smaller, so that distances are exact.
LARGEST = 2**23
#: Bounds are compared with this margin, far above the rounding of square roots.
MARGIN = 1e-9
STATE = "id long, label int, vector binary, codes binary, bounds binary, stamps binary, error long, compared int"


def scaled(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``id``, ``label`` and ``vector`` (whole numbers as 32-bit integers) of the rows whose vectors are complete and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & finite).select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col(vector).cast("array<double>"))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column(2).offsets.to_numpy()
            numbers = np.floor(batch.column(2).values.to_numpy(zero_copy_only=False) * SCALE)
            if len(numbers) and np.abs(numbers).max() >= LARGEST:
                raise ValueError(f"a vector has a component of {LARGEST // SCALE} or more")
            data = numbers.astype("<i4")
            packed = pa.array([data[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], names=["id", "label", "vector"])

    return map_batches(rows, scale, "id long, label int, vector binary")


def _parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Packed vectors as an array of rows, parts and components."""
    packed = column.to_pylist()
    if any(len(v) != 4 * parts * width for v in packed):
        raise ValueError(f"all vectors need {parts * width} components, {parts} equal parts")
    return np.frombuffer(b"".join(packed), "<i4").reshape(len(packed), parts, width).astype(np.float64)


def _moves(books: list[np.ndarray]) -> np.ndarray:
    """By round, part and entry: how far any other entry has moved since that round."""
    now = books[-1]
    moved = np.stack([np.sqrt(((now - book) ** 2).sum(-1)) for book in books])
    if moved.shape[-1] < 2:
        return np.zeros_like(moved)
    order = np.sort(moved, -1)
    own_is_largest = np.arange(moved.shape[-1]) == moved.argmax(-1)[..., None]
    return np.where(own_is_largest, order[..., -2:-1], order[..., -1:])


def assigned(rows: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Rows with the codes of their nearest entries in the last of ``books``, and the bounds that later rounds use.

    ``error`` is the sum of squared distances; ``compared`` counts the parts that were compared with all entries.
    """
    book, moves = books[-1], _moves(books)
    parts, entries, width = book.shape
    lengths = (book**2).sum(-1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            vectors = _parts(batch.column("vector"), parts, width)
            if "codes" in batch.schema.names:
                codes, stamps = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(n, parts).copy() for c in ("codes", "stamps"))
                bounds = np.frombuffer(b"".join(batch.column("bounds").to_pylist()), "<f8").reshape(n, parts).copy()
            else:
                codes, stamps, bounds = np.zeros((n, parts), np.uint8), np.zeros((n, parts), np.uint8), np.full((n, parts), -1.0)
            errors, compared = np.zeros(n), np.zeros(n, np.int32)
            for p in range(parts):
                x, code = vectors[:, p], codes[:, p]
                own = ((x - book[p, code]) ** 2).sum(-1)
                open_ = np.flatnonzero(np.sqrt(own) * (1 + MARGIN) >= (bounds[:, p] - moves[stamps[:, p], p, code]) * (1 - MARGIN))
                distances = (x[open_] ** 2).sum(-1)[:, None] - 2 * x[open_] @ book[p].T + lengths[p]
                nearest = distances.argmin(-1)
                each = np.arange(len(open_))
                own[open_] = distances[each, nearest]
                distances[each, nearest] = np.inf
                codes[open_, p], stamps[open_, p], bounds[open_, p] = nearest, len(books) - 1, np.sqrt(distances.min(-1))
                errors += own
                compared[open_] += 1
            packed = [pa.array([row.tobytes() for row in a], pa.binary()) for a in (codes, bounds.astype("<f8"), stamps)]
            columns = [batch.column("id"), batch.column("label"), batch.column("vector"), *packed, pa.array(errors.astype(np.int64)), pa.array(compared)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "vector", "codes", "bounds", "stamps", "error", "compared"])

    return map_batches(rows, assign, STATE)


def moved(rows: DataFrame, book: np.ndarray) -> np.ndarray:
    """The next codebook: each entry becomes the mean of its parts, rounded down; entries without parts stay.

    Every task adds up its own rows, so one small row per entry and task is shuffled.
    """
    parts, entries, width = book.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            vectors = _parts(batch.column(0), parts, width)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts)
            for p in range(parts):
                counts[p] += np.bincount(codes[:, p], minlength=entries)
                for d in range(width):
                    sums[p, :, d] += np.bincount(codes[:, p], vectors[:, p, d], entries).astype(np.int64)
        used = np.argwhere(counts)
        columns = [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[counts > 0]), pa.array(list(sums[counts > 0]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "n", "sums"])

    added = map_batches(rows.select("vector", "codes"), add, "part long, entry long, n long, sums array<long>")
    totals = added.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("sums")[d]) for d in range(width)])
    after = book.copy()
    # One row per entry.
    for part, entry, n, *sums in totals.collect():
        after[part, entry] = [s // n for s in sums]
    return after


def compressed(vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Coded rows (``id``, ``label``, ``codes``, ``error``, ``compared``) and the codebooks by part, entry and component.

    Vectors that are missing, or hold missing or non-finite components, are left out.  The others need equal lengths.
    The first codebook holds the vectors of the smallest ids (missing ids last); equal distances go to the first entry.
    """
    rows = written(scaled(vectors, vector), "vectors")
    first = [np.frombuffer(r[0], "<i4") for r in rows.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()]
    length = len(first[0]) if first else 0
    if length % parts or any(len(v) != length for v in first):
        raise ValueError(f"vectors must have equal lengths that {parts} divides")
    books = [np.array(first, np.float64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)]
    for _ in range(rounds if first else 0):
        rows = written(assigned(rows, books), "vector-codes")
        books.append(moved(rows, books[-1]))
    return written(assigned(rows, books).drop("vector", "bounds", "stamps"), "vector-codes"), books[-1].astype(np.int64)


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors with their errors, alone and summed over each label, and a digest of the codebooks."""
    rows, books = compressed(spark.read.parquet(table_path(data_dir, "embeddings")))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # Written, so that its size decides how it is joined.
    by_label = written(rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
