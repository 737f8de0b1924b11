"""Spans of text found by patterns, as column expressions.

A span is a struct of ``start`` and ``end`` (code points, end exclusive) and the matched ``value``.
Patterns must not match an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string>"
#: Matches placed at a time.
BLOCK = 128
MARKED = "struct<start:int,rank:int,kind:string,end:int>"


def with_spans(table: DataFrame, patterns: dict[str, Column | str], text: str = "text") -> DataFrame:
    """Add one array of spans per pattern: leftmost matches that do not overlap, in order.

    The matches and the text between them give each match its place, so a text is read twice
    at most, and only once where nothing matches.
    """
    regexes = {name: F.lit(p) if isinstance(p, str) else p for name, p in patterns.items()}
    table = table.withColumns({f"{name}_found": F.regexp_extract_all(text, regex, F.lit(0)) for name, regex in regexes.items()})
    spans = {name: _placed(F.col(text), F.col(f"{name}_found"), regex) for name, regex in regexes.items()}
    return table.withColumns(spans).drop(*[f"{name}_found" for name in patterns])


def _placed(text: Column, found: Column, regex: Column) -> Column:
    """Matches with their places, summed up block by block so that a long list isn't copied for each match."""
    none = F.array().cast(f"array<{SPAN}>")
    gaps = F.slice(F.split(text, regex, -1), F.lit(1), F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def step(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    def block(so_far: Column, xs: Column) -> Column:
        begin = F.struct(so_far["at"].alias("at"), none.alias("spans"))
        return F.aggregate(xs, begin, step, lambda end: F.struct(end["at"].alias("at"), F.concat(so_far["blocks"], F.array(end["spans"])).alias("blocks")))

    def blocks(xs: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int")), lambda i: F.slice(xs, i * BLOCK + 1, F.lit(BLOCK)))

    # The single-entry array names the steps, so that they are computed once.
    steps_in_blocks = F.flatten(F.transform(F.array(steps), blocks))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
    return F.when(F.size(found) == 0, none).otherwise(F.aggregate(steps_in_blocks, begin, block, lambda end: F.flatten(end["blocks"])))


def marked(kinds: dict[str, Column]) -> Column:
    """One array of all spans with their kinds, by start and then by the order of ``kinds``."""

    def labelled(spans: Column, rank: int, kind: str) -> Column:
        span = lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"))
        return F.transform(spans, span).cast(f"array<{MARKED}>")

    return F.array_sort(F.concat(*[labelled(spans, rank, kind) for rank, (kind, spans) in enumerate(kinds.items())]))


def listed(spans: Column) -> Column:
    """Marked spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each marked span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(so_far: Column, s: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        mask = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        parts = F.when(s["start"] >= so_far["at"], F.concat(so_far["parts"], F.array(before, mask))).otherwise(so_far["parts"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), parts.alias("parts"))

    def finish(end: Column) -> Column:
        return F.concat(F.array_join(end["parts"], ""), F.substring(text, end["at"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, finish))
