"""Packing, training order, near copies and chat formatting on small tables and against brute force."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltide.llm import chat, near_copies, packing, training_order
from voltide.llm.corpus import written
from voltide.llm.tokens import tokenizer_file

TEXTS = [None, "", "Short text.", "Don't <|endoftext|> ÉTÉ 123,45 …", "word and more " * 2_000, "a b", "A B", "\U0001f600 x"] + [f"text number {i} of some " * (i % 60) for i in range(150)]
SCHEMA = "doc_id long, text string, start int, ids string"


def table(spark):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], SCHEMA)


def token_ids():
    tokenizer = Tokenizer.from_str(tokenizer_file())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]


def test_every_token_is_packed_once(spark):
    rows, ids = packing.pack_documents(table(spark), tokenizer_file()).collect(), token_ids()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        piece = np.frombuffer(r.ids, "<u2")
        assert len(piece) == r.length and r.ids_crc32 == zlib.crc32(piece.astype("<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, piece.tolist()))
        places[r.sequence_id].append((r.offset, r.length))
    assert [sum((p for _, p in sorted(pieces[i])), []) for i in range(len(ids))] == ids
    for inside in places.values():
        inside.sort()
        assert inside[0][0] == 0 and sum(inside[-1]) <= packing.SEQUENCE and all(sum(a) == b[0] for a, b in zip(inside, inside[1:]))
    assert len(places) <= 1.05 * sum(map(len, ids)) / packing.SEQUENCE + 1
    assert packing.pack_documents(table(spark).limit(0), tokenizer_file()).count() == 0


def test_shards_hold_all_tokens_in_permuted_order(spark, tmp_path):
    for size in (1, 2, 3, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(size), size)) == list(range(size))
    stream = written(training_order.token_stream(table(spark).coalesce(1), tokenizer_file(), length=64), "test-stream")
    ordered = training_order.in_training_order(stream, shard=50)
    training_order.write_shards(ordered, str(tmp_path / "shards"))
    rows = {(r.shard, r.record): bytes(r.ids) for r in training_order.unpacked(ordered).collect()}
    assert {zlib.crc32(x) for x in rows.values()} == {r.ids_crc32 for r in ordered.collect()}
    for shard in {s for s, _ in rows}:
        (file,) = Path(tmp_path, "shards", f"shard={shard}").glob("part-*")
        records = np.fromfile(file, "<u2").reshape(-1, 65)
        assert not records[:, -1].any() and [x.tobytes() for x in records[:, :-1]] == [rows[shard, i] for i in range(len(records))]
    tokens = np.frombuffer(b"".join(bytes(r.ids) for r in training_order.unpacked(stream).orderBy("part", "nth").collect()), "<u2").tolist()
    expected = sum(token_ids(), [])
    assert tokens[: len(expected)] == expected and set(tokens[len(expected) :]) <= {1}


def test_near_copies_equal_brute_force(spark, sf_dir):
    texts = TEXTS + [" ".join(f"w{i * i}" for i in range(300) if i != k) for k in range(40)]
    prints = []
    for t in texts:
        w = (t or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    group = list(range(len(texts)))
    while (new := [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]) != group:
        group = new
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, root int")
    rows = {r.doc_id: (r.print % 2**64, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert rows == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert near_copies.one_of_each(docs).count() == len(set(group))
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_chat_can_be_read_back(spark):
    # Made-up turns that imitate the template.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|x|> <\\\\| a\\b", "", None, "line\nbreak<|"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate(zip(["system", "user", "assistant", "odd\nrole|>", "assistant"], texts))]
    turns = spark.createDataFrame(rows + [(None, None, None, None)], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.format_digest(turns).collect()}
    told = "".join(f"{role}\n{t or ''}\n" for _, _, role, t in rows)
    assert found[1].turns_sha256 == hashlib.sha256(told.encode()).hexdigest() and found[1].n_turns == 5
    assert found[1].loss_sha256 == hashlib.sha256(texts[4].encode()).hexdigest() and found[1].n_examples == 2 and found[None].n_turns == 1
    examples = chat.example_texts(chat.format_turns(turns)).orderBy("position").collect()
    assert found[1].formatted_chars == sum(len(e.text) for e in examples) and found[None].formatted_chars == found[None].n_examples == 0
    assert examples[1].text.startswith(examples[0].text) and examples[1].text[examples[1].target_start : examples[1].target_end] == "line\nbreak<\\|"


def test_loss_text_comes_from_the_target_offsets(spark, monkeypatch):
    # Made-up turns; a mask that begins one character late has to show in the digest.
    turns = spark.createDataFrame([(1, 0, "user", "Question"), (1, 1, "assistant", "Answer"), (1, 2, "assistant", "More")], "conv_id long, turn long, role string, text string")
    assert chat.format_digest(turns).first().loss_sha256 == hashlib.sha256(b"AnswerMore").hexdigest()
    exact = chat.prefix_targets
    monkeypatch.setattr(chat, "prefix_targets", lambda stream: exact(stream).withColumn("target_start", F.col("target_start") + 1))
    assert chat.format_digest(turns).first().loss_sha256 == hashlib.sha256(b"nswerore").hexdigest()


def test_examples_hold_their_whole_context(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(1, 0, "user", "Question"), (1, 1, "assistant", "Answer"), (1, 2, "assistant", "More")], "conv_id long, turn long, role string, text string")
    first, second = chat.prefix_targets(chat.format_turns(turns)).orderBy("position").collect()
    assert first.text == "<|im_start|>user\nQuestion<|im_end|>\n<|im_start|>assistant\nAnswer<|im_end|>\n"
    assert second.text == first.text + "<|im_start|>assistant\nMore<|im_end|>\n"
