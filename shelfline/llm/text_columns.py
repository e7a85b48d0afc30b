"""Text expressions shared by the native corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and every other character unchanged."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def pattern_matches(docs: DataFrame, patterns: dict[str, str], around: int = 0, needs: dict[str, str] | None = None) -> DataFrame:
    """(row, doc_id, kind, start, end, match, before, after) per match of each pattern in `text`, by kind.

    Places are in code points, the end is exclusive. Matches of a kind are leftmost and do not
    overlap. A row without any match has one with a null kind, a null text counts as empty. `before`
    and `after` are up to `around` characters beside the match, at most up to the next of its kind.
    `needs` gives simpler patterns that every text with a match of the kind has: others are skipped.

    A match starts after all gaps and matches before it, so running sums of their lengths give its
    place; the text itself stays in one row.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id())
    # Matches and gaps are columns of their own, so that each pattern runs once over a text, and once more if it matches.
    matches = {kind: F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()}
    for kind, need in (needs or {}).items():
        matches[kind] = F.when(F.col("text").rlike(need), matches[kind]).otherwise(F.array().cast("array<string>"))
    rows = rows.select("row", "doc_id", "text", *[found.alias(f"match_{kind}") for kind, found in matches.items()])
    gaps = [F.when(F.size(f"match_{kind}") > 0, F.split("text", pattern, -1)).alias(f"gap_{kind}") for kind, pattern in patterns.items()]
    rows = rows.select("row", "doc_id", *[f"match_{kind}" for kind in patterns], *gaps)
    found = []
    for kind in patterns:
        match, gap = F.col(f"match_{kind}"), F.col(f"gap_{kind}")
        parts = F.arrays_zip(
            F.slice(F.transform(gap, F.length), 1, F.size(match)).alias("gap"),
            match.alias("match"),
            F.slice(F.transform(gap, lambda g: F.right(g, F.lit(around))), 1, F.size(match)).alias("before"),
            F.slice(F.transform(gap, lambda g: F.left(g, F.lit(around))), 2, F.size(match)).alias("after"),
        )
        found.append(F.struct(F.lit(kind).alias("kind"), parts.alias("parts")))
    kinds = F.filter(F.array(*found), lambda k: F.size(k["parts"]) > 0)
    each = rows.select("row", "doc_id", F.explode_outer(kinds).alias("k"))
    each = each.select("row", "doc_id", F.col("k.kind").alias("kind"), F.posexplode_outer("k.parts").alias("i", "part"))
    end = F.sum(F.col("part.gap") + F.length("part.match")).over(Window.partitionBy("row", "kind").orderBy("i"))
    return each.select("row", "doc_id", "kind", (end - F.length("part.match")).alias("start"), end.alias("end"), "part.match", "part.before", "part.after")
