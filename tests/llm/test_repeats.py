"""Repeated passages against a search of every window."""

from __future__ import annotations

import hashlib

import xxhash
from pyspark.sql import functions as F

from voltide.llm.corpus import documents
from voltide.llm.repeats import CHUNK, LENGTH, without_repeats


def expected(texts: list[bytes]) -> list[tuple[int, int, int, str]]:
    seen, out = set(), []
    for text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if (window := text[i : i + LENGTH]) in seen:
                covered[i : i + LENGTH] = b"\1" * LENGTH
            seen.add(window)
        kept = bytes(b for b, c in zip(text, covered, strict=True) if not c)
        out.append((len(text), sum(covered), sum(c and not p for p, c in zip(b"\0" + covered, covered)), hashlib.sha256(kept).hexdigest()))
    return out


def result(docs) -> dict:
    rows = without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    return sorted(((r[0], tuple(r)[1:]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0))


def test_every_window_of_the_documents(spark, sf_dir):
    docs = documents(spark, sf_dir).repartition(7)
    rows = sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect())
    assert result(docs) == list(zip([d for d, _ in rows], expected([t for _, t in rows]), strict=True))


def test_odd_texts(spark):
    words = " ".join(str(i * i) for i in range(400))
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 350, words[:100], words[1:100], words[50:400], words, "é" + words[300:450] + "ü" * 60, "ab" * 500, "é" * 50, words[:99] + "!" + words[:101]]
    texts += ["long " + words[700:900] + "0123456789abcde " * ((CHUNK + 500) // 16) + words[650:950]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, version string, start int")
    assert [r for _, r in result(docs)] == expected([(t or "").encode() for t in texts])
    assert result(docs.limit(0)) == []
    twice = result(docs.union(docs))
    assert twice[::2] == twice[1::2] == result(docs)
    assert result(docs.withColumn("doc_id", F.lit(None).cast("long"))).__len__() == len(texts)


def test_texts_of_one_id_with_similar_digests(spark):
    words, seen = " ".join(str(i * i) for i in range(100)), {}
    for i in range(1_000_000):
        # Every other text begins with a passage that stands elsewhere.
        text = words[:200] * (i % 2) + f" {i} is the number of this text"
        other = seen.setdefault(xxhash.xxh64_intdigest(text.encode(), 42) & 0xFFFFFF, text)
        if len(other) < 100 < len(text) or len(text) < 100 < len(other):
            break
    docs = spark.createDataFrame([(1, words), (2, text), (2, other)], "doc_id long, text string")
    rows = sorted(tuple(r)[:4] + (bytes(r.kept).decode(),) for r in without_repeats(docs).collect())
    short, long = sorted((text, other), key=len)
    assert rows == [(1, len(words), 0, 0, words), (2, len(short), 0, 0, short), (2, len(long), 200, 1, long[200:])]
