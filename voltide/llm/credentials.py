"""Secrets in text, judged by who else has them.

Patterns find everything that looks like a credential.  Whether one is live shows in the corpus: an
example from a manual is copied by many owners, a working credential stays with its own.  Hashes of
all candidates are therefore counted by distinct owners and repositories.  A document is its own
repository, and its source is its owner.

What follows a label like ``secret:`` may also be an ordinary word.  Strings without a digit are therefore looked
up in all texts: many owners use an ordinary word, and only one its password.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.corpus import documents, identified, joined, written
from voltide.llm.spans import MARKED, listed, marked, with_spans

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
#: What stands before the credential in an assignment.
ASSIGN_HEAD = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
ACCESS = "AKIA[A-Z0-9]{16,}+"
HEX = r"(?:(?<![0-9a-f])|\G)[0-9a-f]{24,}+"
_KEY_CHAR = "[A-Za-z0-9+/_=-]"
#: Bare strings that may be credentials: long runs of key characters.
BARE = rf"(?<!{_KEY_CHAR}){_KEY_CHAR}{{20,}}+"
#: Characters of an assigned value; a shorter one is dropped.
MIN_ASSIGNED = 6
MIN_DIGITS = 3
MIN_DISTINCT_CHARS = 10
#: A credential that more owners than this have is an example.
MAX_OWNERS = 2


def _core(value: Column) -> Column:
    return F.regexp_replace(value, ASSIGN_HEAD, "")


def _bare(value: Column) -> Column:
    """A string without the punctuation around it."""
    return F.btrim(value, F.lit("+/_.=-"))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and the arrays ``assign``, ``access``, ``hex`` and ``bare`` of each row's spans.

    An empty or missing text has none.  An assignment of fewer than six characters is dropped.
    """
    found = with_spans(identified(docs), {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "bare": BARE})
    return found.select(
        "doc_id", "digest",
        F.filter("assign", lambda s: F.length(_core(s["value"])) >= MIN_ASSIGNED).alias("assign"),
        "access", "hex",
        F.filter("bare", lambda s: (F.length(F.regexp_replace(s["value"], "[^0-9]+", "")) >= MIN_DIGITS) & (F.size(F.array_distinct(F.split(s["value"], ""))) > MIN_DISTINCT_CHARS)).alias("bare"),
    )


def _credentials() -> Column:
    """The strings behind all matches of a row, with the places where they stand.  Mere punctuation is none."""
    inner = F.transform("assign", lambda s: F.struct((s["end"] - F.length(_core(s["value"]))).alias("start"), s["end"].alias("end"), _core(s["value"]).alias("value")))
    return F.array_distinct(F.filter(F.concat(inner, "access", "hex", "bare"), lambda s: _bare(s["value"]) != ""))


def _word_owners(docs: DataFrame, owner: Column, found: DataFrame) -> DataFrame:
    """``hash`` and ``owner`` of each credential without a digit, for all owners whose texts hold it as a word."""
    words = found.select(F.explode("credentials.value").alias("word")).select(_bare(F.col("word")).alias("word")).where("NOT word RLIKE '[0-9]'").distinct()
    # Written, so that Spark knows how few they are and sends them to the texts, instead of all words to them.
    words = written(words, "credential-words")
    used = F.array_distinct(F.filter(F.split("text", r"[^A-Za-z0-9+/_.=-]+"), lambda w: F.length(w) >= MIN_ASSIGNED))
    used = docs.select(owner.alias("owner"), F.explode(used).alias("word")).select("owner", _bare(F.col("word")).alias("word"))
    return used.join(words, "word", "left_semi").distinct().select(F.sha2("word", 256).alias("hash"), "owner")


def find_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Per row: ``doc_id``, ``digest``, counts per pattern, ``base`` (marked matches), ``live`` (places of live credentials)
    and ``spans`` (both).  Rows without an owner share one.
    """
    named = F.coalesce(F.col(f"`{owner}`").cast("string"), F.lit(""))
    owners = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"), named.alias("owner"))
    kinds = {k: F.col(k) for k in ("assign", "access", "hex")}
    found = find_candidates(docs)
    found = written(found.select("doc_id", "digest", *[F.size(s).cast("long").alias(f"n_{k}") for k, s in kinds.items()], marked(kinds).alias("base"), _credentials().alias("credentials")), "credentials")
    places = found.where(F.size("credentials") > 0).select("doc_id", "digest", F.explode("credentials").alias("c")).select("doc_id", "digest", "c.start", "c.end", F.sha2(_bare(F.col("c.value")), 256).alias("hash")).distinct()
    held = places.select("doc_id", "digest", "hash").distinct()
    held = joined(held, owners).select("hash", "owner", "doc_id").distinct()
    held = held.groupBy("hash", "owner").agg(F.count("*").alias("n")).unionByName(_word_owners(docs, named, found).withColumn("n", F.lit(0).cast("long")))
    spread = held.groupBy("hash", "owner").agg(F.sum("n").alias("n")).groupBy("hash").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))
    spread = written(spread, "credential-owners")
    live = (
        places.join(spread.where(F.col("n_owners") <= MAX_OWNERS), "hash")
        .groupBy("doc_id", "digest")
        .agg(F.array_sort(F.collect_list(F.struct("start", F.lit(len(kinds)).alias("rank"), F.lit("live").alias("kind"), "end"))).cast(f"array<{MARKED}>").alias("live"))
    )
    none = F.array().cast(f"array<{MARKED}>")
    return joined(found, live, "left").select(
        "doc_id", "digest", *[f"n_{k}" for k in kinds], "base",
        F.coalesce("live", none).alias("live"), F.array_sort(F.concat("base", F.coalesce("live", none))).alias("spans"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the pattern matches' spans, and all spans as text."""
    found = find_secrets(documents(spark, data_dir))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
