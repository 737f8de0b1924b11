"""Quality measures against plain counting, and benchmark passages with changed words."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from voltide.llm.benchmark_leaks import MIN_EQUAL, OVERLAP, find_leaks
from voltide.llm.corpus import documents
from voltide.llm.quality import judge


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    n = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(spark, sf_dir):
    odd = [None, "", " \n\t\n ", "a", "a b c d e f g h " * 3, "x " * 5_000, "one\n\none\n one\x0b\none", "## a|b <c> &\x1c d", "w" * 50_000, "A good line of text.\n" * 30]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(odd)] * 2, "doc_id long, text string, words int")
    for docs in (table, documents(spark, sf_dir)):
        for r in judge(docs).select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect():
            m = measured(r.text)
            assert tuple(r)[1:6] == m
            assert r.base_failed == (m[0] < 20 or 100 * m[4] > 30 * m[0]) and not (r.base_failed and r.kept)
    assert judge(table.limit(0)).count() == 0


def test_failing_lines_go_and_the_document_stays(spark):
    good = "This is a sentence of a page that has a good number of words, and it ends as it should."
    other = "Another one follows with different words, so that nothing in the text is said twice."
    text = f"Home | News | Sport | Weather | More\n{good}\nWe use cookies.\n{other}\n### $$$ %%%"
    rows = judge(spark.createDataFrame([(1, text), (2, "Home | News | Sport | Weather | More of it\n" * 9 + good)], "doc_id long, text string")).orderBy("row.doc_id").collect()
    assert rows[0].cleaned == f"{good}\n{other}" and rows[0].kept and not rows[1].kept


def test_other_scripts_and_code_stay_whole(spark):
    thai = "\n".join(["ภาษาไทยเป็นภาษาที่มีระดับเสียง และเขียนโดยไม่เว้นวรรคระหว่างคำ แต่เว้นวรรคเมื่อจบประโยค"] + [f"บทที่ {i} กล่าวถึงเรื่องราวของหมู่บ้าน ริมแม่น้ำ" for i in range(8)])
    code = """from os import path
import json as reader

def load(name, folder="data"):
    full = path.join(folder, name)
    with open(full) as source:
        rows = reader.load(source)
    return [r for r in rows if r]

total = sum(len(load(n)) for n in ("a", "b"))
if total > 10 and total < 20:
    print("some rows", total)
"""
    marks = "\n".join(["### $$$ %%% {{{ }}} &&& ;;; |||"] * 3 + [f"{{}} {i} [] <> ;; ;" for i in range(9)])
    menu = "\n".join(f"Part {i} of the site with more links" for i in range(9))
    rows = judge(spark.createDataFrame([(1, thai), (2, code), (3, marks), (4, menu)], "doc_id long, text string")).orderBy("row.doc_id").collect()
    assert [r.kept for r in rows] == [True, True, False, False]
    assert rows[0].cleaned == thai and rows[1].cleaned == code


def test_changed_passages_are_found_and_others_are_not(spark, sf_dir):
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").limit(8)
    rows = []
    for i, r in enumerate(items.orderBy("item_id").collect()):
        words = r.text.split()
        words[9::10] = ["CHANGED"] * len(words[9::10])
        rows += [(i, "Before it. " * 30 + " ".join(words).upper() + " After it."), (100 + i, " ".join(sorted(words)))]
    rows += [(None, None), (200, ""), (201, "word " * 3_000)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string").withColumn("words", F.lit(1))
    odd_items = items.union(spark.createDataFrame([(None, None), (99, ""), (98, "too short")], items.schema))
    found = {r.doc_id for r in find_leaks(docs, odd_items).collect()}
    assert found == set(range(8))
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0


def test_any_few_changed_words_leave_a_passage_found(spark):
    # A made-up passage, with every choice of words changed that still counts as the same, and one of 60 words with every fourth changed.
    passage = [f"word{i}" for i in range(60)]
    changes = [c for n in range(OVERLAP - MIN_EQUAL + 1) for c in combinations(range(OVERLAP), n)]
    rows = [(k, " ".join("changed" if i in c else w for i, w in enumerate(passage[:OVERLAP]))) for k, c in enumerate(changes)]
    rows += [(-1 - r, " ".join("changed" if i % 4 == r else w for i, w in enumerate(passage))) for r in range(4)]
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    found = {r.doc_id for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found == {k for k, _ in rows}


def test_changed_words_in_short_items(spark):
    # Made-up items of 8 to 11 words, with every choice of changed words that still counts as the same.
    items = [(n, " ".join(f"item{n}word{i}" for i in range(n))) for n in range(8, 12)]
    rows = []
    for n, text in items:
        for changed in (c for k in range(n - -(-MIN_EQUAL * n // OVERLAP) + 1) for c in combinations(range(n), k)):
            rows.append((len(rows), n, "Before it. " * 5 + " ".join("other" if i in changed else w for i, w in enumerate(text.split())) + " after it."))
    docs = spark.createDataFrame(rows, "doc_id long, n int, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found <= {(i, n) for i, n, _ in rows}
    for size, _ in items:
        assert sum(n == size for _, n in found) >= 0.9 * sum(n == size for _, n, _ in rows)


def test_very_long_item(spark):
    words = [f"w{i}" for i in range(100_000)]
    docs = spark.createDataFrame([(i, " ".join(["start", *words[a : a + 20], "end"])) for i, a in enumerate((0, 50_000, 99_980))] + [(9, " ".join(words[:7]))], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_equal) for r in found) == [(i, OVERLAP) for i in range(3)]
