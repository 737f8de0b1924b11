"""Personal data: direct identifiers, and the words that give them away.

Addresses and numbers are found by patterns.  Removing them is not enough where a word beside
them, such as a rare name or an employer, still tells whose they were.  The corpus itself shows
how strong that link is: with ``P`` estimated from counts of documents, a term ``t`` discloses the
share ``PMI(e; t) / IC(e)`` of what an identifier ``e`` holds, ``IC(e) = -log P(e)``.  A term that
always comes with the same identifier discloses all of it, and a common word next to nothing.
Terms above one threshold are generalised, terms above a higher one are removed, wherever
in the corpus they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.corpus import documents, identified, joined, written
from voltide.llm.spans import MARKED, listed, marked, masked, with_spans

# Quantifiers are possessive and a match starts at the edge of its run of characters (or where the
# last match ended): what matches stays the same, and long runs cost no repeated attempts.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?"

TERMS = r"[^\p{L}\p{N}]+"
#: Characters on each side of an identifier whose terms count as occurring with it.
CONTEXT_CHARS = 80
#: A link needs this many different surroundings; copies of one passage are one piece of evidence.
MIN_CONTEXTS = 3
#: Shares of an identifier's information above which a term is generalised, or removed.
GENERALISE_AT = 0.9
REMOVE_AT = 0.97


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``text`` and the arrays ``email``, ``ip``, ``card`` and ``phone`` of each row's spans.

    An empty or missing text has none.  A match that fails its check (the range of an address's parts, a
    card's length and check digit, a phone number's length) is dropped.
    """
    found = with_spans(identified(docs), {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE})
    return found.withColumns({
        "ip": F.filter("ip", lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter("card", lambda s: F.length(_digits(s["value"])).between(12, 19) & F.call_function("luhn_check", _digits(s["value"]))),
        "phone": F.filter("phone", lambda s: F.length(_digits(s["value"])).between(9, 15)),
    })


def _terms(text: Column) -> Column:
    """The different terms of a text: runs of letters and digits, in lower case, of four characters or more with a letter."""
    return F.array_distinct(F.filter(F.split(F.lower(text), TERMS), lambda t: (F.length(t) >= 4) & t.rlike(r"\p{L}")))


def _surroundings(text: Column, spans: Column) -> Column:
    """For each span its identity (letters in lower case, numbers as digits) and the terms near it."""

    def near(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, first + 1, s["start"] - first)
        after = F.substring(text, s["end"] + 1, F.lit(CONTEXT_CHARS))
        # The outermost words may be cut and don't count.
        before = F.when(first > 0, F.regexp_replace(before, r"^[\p{L}\p{N}]+", "")).otherwise(before)
        after = F.when(F.length(after) == CONTEXT_CHARS, F.regexp_replace(after, r"[\p{L}\p{N}]+$", "")).otherwise(after)
        identity = F.when(s["value"].contains("@"), F.lower(s["value"])).otherwise(F.regexp_replace(s["value"], "[^0-9.]+", ""))
        return F.struct(identity.alias("entity"), _terms(F.concat_ws(" ", before, after)).alias("terms"))

    return F.transform(spans, near)


def _disclosure(n_term: str) -> Column:
    """The share of an identifier's information that a term gives away, when the term is in ``n_term`` documents."""
    return F.log(F.col("n_both") * F.col("n_docs") / (F.col("n_entity") * F.col(n_term))) / -F.log(F.col("n_entity") / F.col("n_docs"))


def disclosing_terms(found: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The terms that disclose an identifier, and where candidates for them occur.

    A term is in at least as many documents as it is near identifiers.  Those that would disclose too little
    even if they stood nowhere else are no candidates, which spares looking up common words in the corpus.

    ``found`` has ``doc_id``, ``digest`` and ``surroundings``.  Returns ``term`` and ``disclosure`` of the disclosing terms,
    and ``doc_id``, ``digest`` and ``term`` of every candidate's documents.
    """
    together = (
        found.select("doc_id", "digest", F.explode("surroundings").alias("s"))
        .groupBy("doc_id", "digest", "s.entity")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("s.terms")))).alias("terms"))
    )
    together = written(together, "identifier-surroundings")
    entities = together.groupBy("entity").agg(F.count("*").alias("n_entity"))
    links = (
        together.select("entity", F.xxhash64("terms").alias("context"), F.explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("n_both"), F.countDistinct("context").alias("n_contexts"))
        .where(F.col("n_contexts") >= MIN_CONTEXTS)
    )
    near = together.select("doc_id", "digest", F.explode("terms").alias("term")).distinct().groupBy("term").agg(F.count("*").alias("n_near"))
    n_docs = docs.select(F.count("*").alias("n_docs"))
    links = links.join(entities, "entity").join(near, "term").join(F.broadcast(n_docs)).where(F.col("n_entity") < F.col("n_docs"))
    links = written(links.where(_disclosure("n_near") >= GENERALISE_AT), "identifier-links")
    words = identified(docs).select("doc_id", "digest", F.explode(_terms(F.col("text"))).alias("term"))
    places = written(words.join(links.select("term").distinct(), "term", "left_semi"), "candidate-terms")
    counts = places.groupBy("term").agg(F.count("*").alias("n_term"))
    disclosed = (
        links.join(counts, "term")
        .groupBy("term").agg(F.max(_disclosure("n_term")).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE_AT)
    )
    return disclosed, places


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``digest``, counts of identifiers, ``base`` (their marked spans) and ``spans`` (with disclosing terms).

    A disclosing term is marked ``general`` or ``term``, depending on whether it is to be generalised or removed.
    """
    kinds = {k: F.col(k) for k in ("email", "ip", "card", "phone")}
    everything = F.concat(*kinds.values())
    found = find_identifiers(docs).select(
        "doc_id", "digest", *[F.size(s).cast("long").alias(f"n_{k}") for k, s in kinds.items()],
        marked(kinds).alias("base"), _surroundings(F.col("text"), everything).alias("surroundings"),
    )
    found = written(found, "identifiers")
    disclosed, places = disclosing_terms(found.where(F.size("surroundings") > 0), docs)
    per_doc = (
        places.distinct().join(disclosed, "term").groupBy("doc_id", "digest")
        .agg(F.collect_list(F.when(F.col("disclosure") >= REMOVE_AT, F.col("term"))).alias("remove"), F.collect_list(F.when(F.col("disclosure") < REMOVE_AT, F.col("term"))).alias("general"))
    )
    per_doc = written(per_doc, "disclosing-terms")
    texts = joined(identified(docs).dropDuplicates(["doc_id", "digest"]), per_doc)
    one_of = {k: F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(k, "|"), F.lit(r")(?![\p{L}\p{N}])")) for k in ("remove", "general")}
    one_of = {k: F.when(F.size(k) > 0, p).otherwise(F.lit("(?!x)x")) for k, p in one_of.items()}
    terms = with_spans(texts.withColumns({f"{k}_pattern": p for k, p in one_of.items()}), {"term": F.col("remove_pattern"), "generalised": F.col("general_pattern")})
    terms = terms.select("doc_id", "digest", marked({"term": F.col("term"), "general": F.col("generalised")}).alias("terms"))
    later = F.transform(F.coalesce("terms", F.array().cast(f"array<{MARKED}>")), lambda s: s.withField("rank", s["rank"] + len(kinds)))
    return joined(found, terms, "left").select(
        "doc_id", "digest", *[f"n_{k}" for k in kinds], "base", F.array_sort(F.concat("base", later)).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each row, with identifiers and disclosing terms replaced by their kinds."""
    found = find_personal_data(docs).select("doc_id", "digest", "spans").distinct()
    return joined(identified(docs), found).select("doc_id", masked(F.col("text"), F.col("spans")).alias("text"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the identifiers' spans, and all spans as text."""
    found = find_personal_data(documents(spark, data_dir))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone",
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
