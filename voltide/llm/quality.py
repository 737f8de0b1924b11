"""Quality rules that judge lines first and documents by what is left of them.

A page is often good text between menus and notices.  Each line is tested on its own, failing lines
are removed, and a document goes only if too little of it remains.  Two rules look at the document
as a whole: it is too short, or it mostly repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.corpus import SPACES, documents

#: Words per window in which repetition is looked for.
WINDOW = 8
MIN_WORDS = 20
#: Largest percentage of a document's words that repeated windows may hold.
MAX_REPEATED = 30
#: Largest share of a line's characters that may be neither letters nor digits.
MAX_MARKS = 0.2
#: Separators between the entries of a menu, and the number of entries that make one.
MENU_SEPARATOR = r"\s[|»›·•>/]+\s"
MENU_ENTRIES = 4
#: Phrases of notices and page furniture; they count in lines of up to `NOTICE_CHARS` characters.
NOTICES = r"(?i)\b(?:" + "|".join([
    "accept (?:all )?cookies", "we use cookies", "cookie (?:policy|settings)", "privacy policy", "terms (?:of|and) (?:use|service|conditions)",
    "all rights reserved", "enable javascript", "subscribe to our", "sign up for", "click here", "skip to (?:main )?content", "share (?:this|on)",
]) + ")"
NOTICE_CHARS = 200
#: Marks that end or divide sentences, and the letters of scripts that are written without them.
SENTENCE = r"[.!?…:;。！？؟۔।॥։።\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
#: Lines of program code: statements with an end mark, calls and assignments.  A page with this share of them is code.
CODE = r"[\w)\]\"'][ \t]*[;{]\s*$|\w\(.*\)|\w[ \t]+[-+*/:]?=[ \t]+\S"
CODE_CHARS, CODE_SHARE = 200, 0.25
#: A document keeps at least this share of its visible characters.
MIN_KEPT = 0.5

#: A character that belongs to a word.
WORD = r"[^\x20\x09-\x0D]"


def _n(text: Column, pattern: str) -> Column:
    """Characters of the text outside the pattern's matches."""
    return F.length(F.regexp_replace(text, pattern, ""))


def is_furniture(line: Column) -> Column:
    """True for menus and notices."""
    menu = F.size(F.split(line, MENU_SEPARATOR)) >= MENU_ENTRIES
    return menu | ((F.length(line) <= NOTICE_CHARS) & line.rlike(NOTICES))


def is_no_prose(line: Column) -> Column:
    """True for lines of mostly marks, and runs of words without any sentence punctuation."""
    marks = _n(line, r"[\p{L}\p{M}\p{N}\s]+") > MAX_MARKS * F.length(line)
    return marks | (~line.rlike(SENTENCE) & (F.size(F.split(F.trim(line), SPACES)) >= 3))


def good_lines(lines: Column) -> Column:
    """The lines that pass, and blank ones.  Pages of code need not read like prose."""
    blank = lambda x: ~x.rlike(WORD)
    # The marks are looked for first, which spares most prose the longer search.
    is_code = lambda x: (F.length(x) <= CODE_CHARS) & x.rlike("[;{(=]") & x.rlike(CODE)
    code = F.size(F.filter(lines, is_code)) >= CODE_SHARE * F.size(F.filter(lines, lambda x: x.rlike(WORD)))
    as_code = F.filter(lines, lambda x: blank(x) | ~is_furniture(x))
    return F.when(code, as_code).otherwise(F.filter(lines, lambda x: blank(x) | ~(is_no_prose(x) | is_furniture(x))))


def _pairs(hashes: Column, apart: int) -> Column:
    """Hashes of each entry with the one ``apart`` later."""
    n = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(apart + 1), n), lambda a, b: F.xxhash64(a, b))


def repeated_words(windows: Column) -> Column:
    """Words that lie in windows which occur more than once, given the hash of the window at each word."""
    at = F.array_sort(F.zip_with(windows, F.sequence(F.lit(1), F.size(windows)), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    n = F.size(at)
    edge = F.array(F.struct(F.lit(None).cast("long").alias("h"), F.lit(0).alias("i")))
    neighbours = F.zip_with(F.concat(edge, F.slice(at, F.lit(1), n - 1)), F.concat(F.slice(at, F.lit(2), n - 1), edge), lambda a, b: F.struct(a["h"].alias("a"), b["h"].alias("b")))
    repeated = F.zip_with(at, neighbours, lambda x, y: F.when(x["h"].eqNullSafe(y["a"]) | x["h"].eqNullSafe(y["b"]), x["i"]))
    starts = F.array_sort(F.filter(repeated, lambda i: i.isNotNull()))
    empty = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(starts, empty, lambda s, i: F.struct((i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n")), lambda s: s["n"])


def judge(docs: DataFrame) -> DataFrame:
    """The input's rows as ``row`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``cleaned`` (the text without failing lines) and ``kept``.

    A missing or empty text has no words and is not kept.
    """
    text = F.coalesce("text", F.lit(""))
    table = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"))
    table = table.select("row", "text", F.transform(F.filter(F.split("text", SPACES), lambda w: w != ""), lambda w: F.xxhash64(w)).alias("words"), F.split("text", "\n").alias("lines"))
    table = table.withColumn("good", good_lines(F.col("lines")))
    table = table.withColumns({"pairs": _pairs(F.col("words"), 1), "worded": F.filter("lines", lambda x: x.rlike(WORD))})
    table = table.withColumn("fours", _pairs(F.col("pairs"), 2))
    table = table.withColumn("windows", _pairs(F.col("fours"), 4))
    long = lambda c: c.cast("long")
    table = table.select(
        "row", long(F.size("words")).alias("n_words"), long(_n(F.col("text"), SPACES)).alias("word_chars"), long(_n(F.col("text"), "[^#*$%&|<>]+")).alias("n_symbols"),
        long(F.size("worded") - F.size(F.array_distinct("worded"))).alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeated_words(F.col("windows"))).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
        (F.size("good") == F.size("lines")).alias("whole"), F.array_join("good", "\n").alias("cleaned"))
    left = F.when(F.col("whole"), F.col("word_chars")).otherwise(_n(F.col("cleaned"), SPACES))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return table.withColumns({"base_failed": failed, "kept": ~failed & (left >= MIN_KEPT * F.col("word_chars"))}).drop("whole")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether they keep it."""
    return judge(documents(spark, data_dir)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
