"""Keyed Parquet tables that take corrections as appended batches.

A batch holds only the rows it changes, in a folder of its own; a removed key is a row marked ``deleted``.  Readers
take each key's row from the last batch that names it.  Every eighth batch is merged with the seven before it, every
64th with the 63 before it, and so on, so that few folders are read and each row is rewritten seldom.

Nothing is ever changed in place.  A folder counts once Spark has marked it as complete, so a merge that stops
at any point leaves the table as it was and can be run again, and earlier results stay readable.  Each table
takes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.functions.columns import is_valid_bar
from voltide.sources.bars import BAR_COLUMNS

DELETED = "deleted"
# Batches merged into one folder at a time.
FAN_IN = 8
BAR_KEYS = ("ticker", "date")


def batch_folders(spark: SparkSession, target: str, first: int = 0, last: int | None = None) -> list[tuple[int, int, str]]:
    """First batch, last batch and path of the fewest complete folders that hold batches ``first`` to ``last``, oldest first."""
    root = spark._jvm.org.apache.hadoop.fs.Path(target)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    found = []
    for status in files.listStatus(root):
        begin, end, _ = status.getPath().getName().split("-")
        if int(begin) >= first and (last is None or int(end) <= last):
            found.append((int(begin), int(end), status.getPath().toString()))
    chosen: list[tuple[int, int, str]] = []
    for begin, end, path in sorted(found, key=lambda f: (-f[1], f[0], f[2])):
        if (not chosen or end < chosen[0][0]) and files.exists(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            chosen.insert(0, (begin, end, path))
    return chosen


def _write(rows: DataFrame, target: str, first: int, last: int) -> None:
    rows.write.parquet(f"{target}/{first:09}-{last:09}-{uuid.uuid4().hex}")


def _latest(spark: SparkSession, folders: Sequence[tuple[int, int, str]], keys: Sequence[str]) -> DataFrame:
    """Each key's row from the last folder that names it.  The oldest folder, mostly the largest, isn't shuffled for a few later rows."""
    oldest, *later = [spark.read.parquet(path) for _, _, path in folders]
    if not later:
        return oldest
    numbered = reduce(DataFrame.union, [t.select(*oldest.columns, F.lit(i).alias("_order")) for i, t in enumerate(later)])
    values = F.struct(*[c for c in oldest.columns if c not in keys])
    newest = numbered.groupBy(*keys).agg(F.max_by(values, "_order").alias("_values")).select(*keys, "_values.*").select(*oldest.columns)
    named = newest.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return oldest.join(named, same, "left_anti").union(newest)


def read_keyed(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The rows of a keyed table as they stand now."""
    return _latest(spark, batch_folders(spark, target), keys).where(~F.col(DELETED)).drop(DELETED)


def merge_keyed(spark: SparkSession, target: str, rows: DataFrame, keys: Sequence[str], batch: int | None = None) -> DataFrame:
    """Append ``rows``, one per key, with the flag ``deleted`` for keys to remove; returns the table's rows.

    ``batch`` numbers the batches of a stream: one that is already in the table is not added again.
    """
    written = batch_folders(spark, target)
    last = written[-1][1] if written else -1
    batch = last + 1 if batch is None else batch
    if batch > last:
        _write(rows, target, batch, batch)
    size = FAN_IN
    while (batch + 1) % size == 0:
        first = batch + 1 - size
        parts = batch_folders(spark, target, first, batch)
        if len(parts) > 1:
            merged = _latest(spark, parts, keys)
            _write(merged.where(~F.col(DELETED)) if first == 0 else merged, target, first, batch)
        size *= FAN_IN
    return read_keyed(spark, target, keys)


def upsert_bars(spark: SparkSession, target: str, latest: DataFrame, batch: int | None = None) -> DataFrame:
    """Merge the latest landing per (ticker, date) into a keyed clean-bar table.

    A valid landing replaces or adds its bar; an invalid one removes the bar of its key.
    """
    return merge_keyed(spark, target, latest.select(*BAR_COLUMNS, (~is_valid_bar()).alias(DELETED)), BAR_KEYS, batch)
