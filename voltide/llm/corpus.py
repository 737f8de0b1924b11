"""What the operators share: reading text tables, recognising a row again, and tables written to cut lineage."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.workspace import shared_root, table_path

#: White space of the word rule: the blank and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``text`` (never null) of each row.

    ``doc_id`` and ``digest`` recognise a row when results are joined back, even where
    different rows carry the same id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("digest"), text.alias("text"))


def joined(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join what was found about a row (``doc_id``, ``digest`` and more) to the row; missing ids are equal."""
    right = right.withColumnsRenamed({"doc_id": "other_id", "digest": "other_digest"})
    same = (F.col("digest") == F.col("other_digest")) & F.col("doc_id").eqNullSafe(F.col("other_id"))
    return left.join(right, same, how).drop("other_id", "other_digest")


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row packed into ``row``, next to its ``doc_id`` and ``digest``, so no column name can clash."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def written(table: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The table, written to a new folder in the shared workspace and read again.

    Later steps then start from files that outlive any executor, with a known size.
    """
    spark = table.sparkSession
    path = f"{shared_root(spark)}/voltide/llm/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path, compression=compression)
    return spark.read.schema(table.schema).parquet(path)


def share_package(spark: SparkSession) -> None:
    """Let Python functions that run in tasks use this package.

    Workers on this machine import it from where the session did.  On a cluster it has to be installed, or
    passed with ``--py-files``.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))


def map_batches(table: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` for functions of this package."""
    share_package(table.sparkSession)
    return table.mapInArrow(function, schema)
