"""Each stage of the corpus pipeline on small made-up documents, and the whole of it on odd ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from voltide.llm.tokens import tokenizer_file

SYLLABLES = ["ba", "ler", "mo", "nis", "ta", "rol", "ve", "kun", "di", "sar", "pel", "go"]


def prose(seed: int, sentences: int = 14) -> str:
    """Sentences of twelve invented words, different for each seed."""
    rng = random.Random(seed)
    return " ".join(" ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(12)).capitalize() + "." for _ in range(sentences))


# The columns beside doc_id and text have names that the stages use themselves.
SCHEMA = "doc_id long, text string, source string, digest int, row string, kept boolean, n_chars long"


def table(spark, texts: dict, source="site"):
    return spark.createDataFrame([(i, t, source, 1, "r", None, len(t or "")) for i, t in texts.items()], SCHEMA)


@pytest.fixture
def benchmark_dir(spark, tmp_path):
    items = [(1, prose(900, 3)), (None, None), (2, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def kept(result, docs) -> dict:
    assert result.columns == docs.columns
    return {r.doc_id: r.text for r in result.collect()}


def test_quality_stage_cleans_and_drops(spark, benchmark_dir):
    docs = table(spark, {1: prose(1), 2: "Home | News | Sport | More\n" + prose(2), 3: "too short", 4: None, 5: ""})
    result = corpus_pipeline.apply_quality_rules(spark, docs, benchmark_dir)
    assert kept(result, docs) == {1: prose(1), 2: prose(2)}
    assert {r.doc_id: r.n_chars for r in result.collect()} == {i: len(prose(i)) for i in (1, 2)}


def test_near_copy_stage_leaves_one_of_each_group(spark, benchmark_dir):
    texts = {i: prose(i) for i in range(1, 20)}
    copies = {100 + i: texts[i].upper() for i in range(1, 20, 2)} | {200: texts[4], 201: texts[4]}
    docs = table(spark, texts | copies)
    assert kept(corpus_pipeline.drop_near_copies(spark, docs.union(docs), benchmark_dir), docs) == texts


def test_leak_stage_drops_benchmark_passages(spark, benchmark_dir):
    docs = table(spark, {1: prose(1), 2: prose(2) + " " + prose(900, 3) + " " + prose(3), 3: None})
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, benchmark_dir), docs) == {1: prose(1), 3: None}


def test_secret_stage_masks_live_credentials_only(spark, benchmark_dir):
    # Invented credentials: one of a single owner, one that many sources copy.
    live, example = "password = q7Rt9xLmZ2vB4n", "api_key = EXAMPLEKEY12345"
    docs = table(spark, {1: f"{prose(1)} {live} {prose(2)}", 2: None, 3: prose(3)})
    for i in range(10, 30):
        docs = docs.union(table(spark, {i: f"{prose(i)} {example}"}, f"site{i}"))
    found = kept(corpus_pipeline.mask_secrets(spark, docs, benchmark_dir), docs)
    assert len(found) == 23 and found[2] is None and found[3] == prose(3)
    assert "q7Rt9xLmZ2vB4n" not in found[1] and found[1].startswith(prose(1)) and found[1].endswith(prose(2))
    assert all("EXAMPLEKEY12345" in found[i] for i in range(10, 30))


def test_all_stages_on_odd_and_empty_tables(spark, benchmark_dir):
    texts = {i: prose(i) for i in range(1, 8)} | {20: None, 21: "", 22: " \n\t", 23: prose(23, 3_000), 24: "x" * 100_000}
    docs = table(spark, texts)
    docs = docs.union(docs).union(table(spark, {None: prose(50)}, None))
    docs.write.parquet(f"{benchmark_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, benchmark_dir)
    tokenizer = Tokenizer.from_str(tokenizer_file())
    good = {i: texts[i] for i in (*range(1, 8), 23)} | {None: prose(50)}
    expected = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in good.items()}
    assert {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()} == expected
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, benchmark_dir).count() == 0
