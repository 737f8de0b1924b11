"""How probable each text is, to a language model that learned from the rest of the corpus.

A self-attention model over subword ids (``attention``) is trained on all machines at once: in each round every task
goes on from the same weights with windows of its own documents, and the changes are averaged.  Beside its score
stands that of plain word frequencies, counted over all documents that the model may learn from.

Texts are read once.  From then on each document is a row of ids and of its different words.
"""

from __future__ import annotations

import ctypes
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm import attention
from voltide.llm.corpus import documents, map_batches, written
from voltide.llm.tokens import tokenizer_file, word_ids

#: Ends each text, among the ids and among the words.
END = 1
#: A small corpus is gone through several times, until so many windows were trained on.
LEAST_WINDOWS = 200_000
ROUNDS = 4
RATE = 0.2
#: Windows of one training step.
STEP_WINDOWS = 128
#: Windows scored at a time.
SCORED_WINDOWS = 512
#: Words with this share of all words are known to every task; there are at most as many as its inverse.
FREQUENT = 4e-6
#: Different words that a task counts before it passes them on.
MAX_COUNTED = 500_000
#: Rows of weights that are averaged together.
PIECE = 4_096
TEXTS = 256


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from learning: about one in seven.  Documents without an id are not."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def id_type(definition: str) -> str:
    """Bytes per id that the tokenizer's vocabulary needs."""
    return "<u2" if word_ids(definition).tokenizer.get_vocab_size() <= 2**16 else "<u4"


def encoded(docs: DataFrame, definition: str) -> DataFrame:
    """Each document's ``ids`` and different ``words`` with their ``counts``; rows with ``total`` hold counts of many learning documents.

    Words are in lower case (Latin letters only) and joined by line breaks.  In totals an id is a word that begins with a blank, and
    the end of a text the word of one blank.
    """
    kind = id_type(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counted, used = word_ids(definition), Counter(), Counter()

        def rows(ids: list, held: list, packed: list, words: list[Counter], total: bool) -> pa.RecordBatch:
            ends = np.cumsum([0, *[len(w) for w in words]], dtype=np.int32)
            counts = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.fromiter((n for w in words for n in w.values()), np.int64, int(ends[-1]))))
            columns = [pa.array(ids, pa.int64()), pa.array(held, pa.bool_()), pa.array(packed, pa.binary()), pa.array([b"\n".join(w).decode() for w in words], pa.string()), counts, pa.array([total] * len(words), pa.bool_())]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "ids", "words", "counts", "total"])

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                names, texts = some.column(0).to_pylist(), [t or "" for t in some.column(1).to_pylist()]
                held = [held_out(name) for name in names]
                every = [t.encode().lower().split() for t in texts]
                words = [Counter(w) for w in every]
                ids = [np.append(x, END).astype(kind) for x in table.encode(texts)]
                learning = [i for i, h in enumerate(held) if not h]
                counted.update(chain.from_iterable(every[i] for i in learning))
                if learning:
                    seen = np.bincount(np.concatenate([ids[i] for i in learning]))
                    used.update({b" %d" % i: int(seen[i]) for i in np.flatnonzero(seen)} | {b" ": len(learning)})
                yield rows(names, held, [x.tobytes() for x in ids], words, False)
                if len(counted) > MAX_COUNTED:
                    yield rows([None], [None], [None], [counted], True)
                    counted = Counter()
        yield rows([None], [None], [None], [counted + used], True)

    schema = "doc_id long, held_out boolean, ids binary, words string, counts array<long>, total boolean"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), encode, schema)


def keep_memory() -> None:
    """Let this process keep what it frees: each batch needs the same large arrays, and fetching them anew takes longer than the arithmetic."""
    allocator = ctypes.CDLL(None)
    if hasattr(allocator, "mallopt"):
        trim_threshold, map_threshold = -1, -3
        allocator.mallopt(trim_threshold, 2**30)
        allocator.mallopt(map_threshold, 2**25)


def _each_word(words: str, counts: str) -> F.Column:
    return F.explode(F.arrays_zip(F.split(words, "\n").alias("word"), F.col(counts).alias("n"))).alias("w")


def word_counts(rows: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all learning documents."""
    totals = rows.where("total AND size(counts) > 0").select(_each_word("words", "counts"))
    return written(totals.groupBy("w.word").agg(F.sum("w.n").alias("n")), "word-counts")


def _sequence(packed: bytes, kind: str, number: np.ndarray) -> np.ndarray:
    return number[np.frombuffer(packed, kind)]


def _trained(rows: DataFrame, kind: str, number: np.ndarray, state: attention.Weights, nth: int, share: float) -> attention.Weights:
    """The state after a round: the mean of what all tasks made of it, each weighted by its windows."""
    outside = len(state["wtokens"]) - 1
    rate = RATE * (1 - 0.9 * nth / ROUNDS)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_memory()
        now = {name: values.copy() for name, values in state.items()}
        weights, squares = ({k[1:]: v for k, v in now.items() if k[0] == mark} for mark in "w²")
        waiting, n, passed, done = [], 0, nth / ROUNDS, 0

        def learn() -> None:
            nonlocal waiting, n, done
            context, targets = (np.concatenate(x) for x in zip(*waiting))
            attention.learn(weights, squares, context, targets, rate)
            waiting, n, done = [], 0, done + len(targets)

        for batch in batches:
            for packed in batch.column(0).to_pylist():
                context, targets = attention.windows(_sequence(packed, kind, number), outside)
                # Over all rounds each window is used once, or several times in a small corpus.
                uses = np.floor(passed + share * np.arange(len(targets) + 1))
                passed = (passed + share * len(targets)) % 1
                used = np.repeat(np.arange(len(targets)), np.diff(uses).astype(int))
                for at in range(0, len(used), STEP_WINDOWS):
                    some = used[at : at + STEP_WINDOWS]
                    waiting.append((context[some], targets[some]))
                    n += len(some)
                    if n >= STEP_WINDOWS:
                        learn()
        if waiting:
            learn()
        changed = [(k, at, done, (v[at : at + PIECE] - state[k][at : at + PIECE]).tobytes()) for k, v in now.items() for at in range(0, len(v), PIECE) if done and (v[at : at + PIECE] != state[k][at : at + PIECE]).any()]
        yield pa.RecordBatch.from_pylist([dict(zip(("name", "at", "weight", "change"), c)) for c in changed], CHANGES)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                change, weight = sums.get((row["name"], row["at"]), (0, 0))
                sums[row["name"], row["at"]] = change + row["weight"] * np.frombuffer(row["change"], np.float32), weight + row["weight"]
        yield pa.RecordBatch.from_pylist([{"name": k, "at": at, "weight": w, "change": (c / w).astype(np.float32).tobytes()} for (k, at), (c, w) in sums.items()], CHANGES)

    changes = map_batches(rows.where("NOT total AND NOT held_out").select("ids"), train, "name string, at long, weight long, change binary")
    after = {name: values.copy() for name, values in state.items()}
    # As large as the model, which the vocabulary bounds.
    for row in map_batches(changes.repartition("name", "at"), add, changes.schema.simpleString()[7:-1].replace(":", " ")).collect():
        piece = after[row["name"]][row["at"] : row["at"] + PIECE]
        piece += np.frombuffer(row["change"], np.float32).reshape(piece.shape)
    return after


CHANGES = pa.schema([("name", pa.string()), ("at", pa.int64()), ("weight", pa.int64()), ("change", pa.binary())])


def trained(rows: DataFrame, kind: str, vocabulary: int, counts: dict[int, int]) -> tuple[attention.Weights, np.ndarray]:
    """A model of the learning documents, and the number that it gives each id, by frequency.

    All ids that they lack share the last number.
    """
    order = sorted(counts, key=lambda i: (-counts[i], i))
    number = np.full(vocabulary, len(order), np.int32)
    number[order] = np.arange(len(order))
    weights = attention.new_weights(np.array([*[counts[i] for i in order], 1], np.float64))
    state = {f"w{k}": v for k, v in weights.items()} | {f"²{k}": np.zeros_like(v) for k, v in weights.items()}
    share = max(1, LEAST_WINDOWS * attention.STEP / max(sum(counts.values()), 1))
    for nth in range(ROUNDS if order else 0):
        state = _trained(rows, kind, number, state, nth, share / ROUNDS)
    return {k[1:]: v for k, v in state.items() if k[0] == "w"}, number


class _Known(dict):
    def __missing__(self, word: str) -> int:
        return 0


def scored(rows: DataFrame, kind: str, weights: attention.Weights, number: np.ndarray, frequent: dict[str, int]) -> DataFrame:
    """Each document's ``score``, and what ``frequent`` words add to the plain one; its other words are left to be looked up."""
    outside = len(weights["tokens"]) - 1
    absent = math.log10(max(1, int((number == outside - 1).sum())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_memory()
        known, row = _Known(frequent), TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                sequences = [_sequence(x, kind, number) for x in some.column("ids").to_pylist()]
                found = np.zeros(len(sequences))
                pairs = [attention.windows(s, outside) for s in sequences]
                context, targets = (np.concatenate(x) for x in zip(*pairs))
                owner = np.repeat(np.arange(len(pairs)), [len(t) for _, t in pairs])
                for a in range(0, len(owner), SCORED_WINDOWS):
                    part = slice(a, a + SCORED_WINDOWS)
                    found += np.bincount(owner[part], attention.log_likelihood(weights, context[part], targets[part]).sum(-1), len(found))
                found = found / math.log(10) - absent * np.array([(s == outside - 1).sum() for s in sequences])
                counts = iter(some.column("counts").flatten().to_numpy())
                out = []
                for doc, held, text, value in zip(some.column("doc_id").to_pylist(), some.column("held_out").to_pylist(), some.column("words").to_pylist(), found):
                    words = text.split("\n") if text else []
                    n, c = np.fromiter(islice(counts, len(words)), np.int64, len(words)), np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                    rare = np.flatnonzero(c == 0)
                    out.append((row, doc, held, int(n.sum()), int(n[c > 0].sum()), float(n @ np.log10(c + 1)), "\n".join([words[i] for i in rare]), n[rare], float(value)))
                    row += 1
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), SCORED.types)], schema=SCORED)

    return map_batches(rows.where("NOT total").select("doc_id", "held_out", "ids", "words", "counts"), score, "row long, doc_id long, held_out boolean, n_words long, n_frequent long, logs double, rare string, counts array<long>, score double")


SCORED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_words", pa.int64()), ("n_frequent", pa.int64()), ("logs", pa.float64()), ("rare", pa.string()), ("counts", pa.list_(pa.int64())), ("score", pa.float64())])


def score_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each row.

    Scores are sums of decimal logarithms.  Tokens are words and the end of the text, which is all that an empty or missing
    text has.  Without learning documents, every token is as unlikely as the others.
    """
    rows = written(encoded(docs, definition), "encoded-texts", "zstd")
    counts = word_counts(rows)
    # One row for each id of the vocabulary at most.
    of_ids = {int(r[0] or -1): r[1] for r in counts.where("word LIKE ' %'").select(F.trim("word"), "n").collect()}
    ends = of_ids.pop(-1, 0)
    words = counts.where("NOT word LIKE ' %'")
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, distinct = n + ends, distinct + (ends > 0)
    frequent = {r[0]: r[1] for r in words.where(F.col("n") >= max(n * FREQUENT, 1)).collect()}
    kind = id_type(definition)
    weights, number = trained(rows, kind, word_ids(definition).tokenizer.get_vocab_size(), of_ids)
    found = written(scored(rows, kind, weights, number, frequent), "scored-texts")
    rare = found.where("size(counts) > 0").select("row", _each_word("rare", "counts")).select("row", "w.word", F.col("w.n").alias("times"))
    rare = rare.join(words.where(F.col("n") < n * FREQUENT), "word").groupBy("row").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    tokens = F.col("n_words") + 1
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + math.log10(ends + 1) - tokens * math.log10(n + distinct + 1)
    return found.join(rare, "row", "left").select(
        "doc_id", "held_out", tokens.alias("n_tokens"), (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every document under a model of the corpus, next to that of plain word frequencies."""
    return score_texts(documents(spark, data_dir), tokenizer_file())
