"""From raw documents to packed training sequences, in stages that can each be rerun from the last one's table.

Every stage but the last takes documents and returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.benchmark_leaks import find_leaks
from voltide.llm.corpus import joined, whole_rows, written
from voltide.llm.credentials import find_secrets
from voltide.llm.near_copies import one_of_each
from voltide.llm.packing import pack_documents
from voltide.llm.quality import judge
from voltide.llm.spans import masked
from voltide.llm.tokens import tokenizer_file
from voltide.workspace import table_path


def _with_text(docs: DataFrame, text: Column) -> Column:
    """The packed row with another text, and its length where the table has a column for that."""
    row = F.col("row").withField("text", text)
    return row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else row


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that fail them."""
    row = F.when(F.col("cleaned") == F.col("row.text"), F.col("row")).otherwise(_with_text(docs, F.col("cleaned")))
    # Filtered once written: the optimizer would copy all measures into the filter, many times over.
    return written(judge(docs).select("kept", row.alias("row")), "judged").where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    rows = joined(whole_rows(docs), one_of_each(docs))
    return rows.dropDuplicates(["doc_id", "digest"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return joined(whole_rows(docs), leaks.select("doc_id", "digest").distinct(), "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live credentials in their texts masked."""
    live = find_secrets(docs).where(F.size("live") > 0).select("doc_id", "digest", "live").distinct()
    text = masked(F.col("row.text"), F.col("live"))
    return joined(whole_rows(docs), live, "left").select(F.when(F.col("live").isNull(), F.col("row")).otherwise(_with_text(docs, text)).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents in pieces, each with its place in a training sequence."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each one's table is written before the next begins."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
