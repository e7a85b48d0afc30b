"""Personal data in documents: strict formats, and what boosted trees find to be like them.

E-mail addresses, IP addresses, payment card numbers and phone numbers are found by their exact
format. People also write them loosely: a phone number without its country code, an address with
"(at)". Generous generators therefore propose every span that may be one, overlaps included. Trees
boosted on format and context judge the proposals. They learn from proposals that lie on a strict
match, without seeing what made it strict (the plus sign, the check digit, the @), so they recognise
the same kind of data without it. By kind, the score that a proposal needs is calibrated on
documents that training left out.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import stored
from shelfline.llm.text_columns import pattern_matches

#: Strict formats, in the order in which their spans are listed. A local part starts where its run
#: of characters does, or right after another match, which keeps the search linear in long runs.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may be an address, and what may be a number of a person: written with separators, the same
#: without its first group, or as one run of digits.
PROPOSALS = {
    "address": r"(?<![\w.%+-])[\w.%+-]++(?:@|\x20?(?:\(at\)|\[at\]|\{at\})\x20?)\w[\w-]*+(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[\w-]++)*+",
    "number": r"(?<![\w.])\(?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?!\w)",
    "local": r"(?<=[0-9][\x20.-])\(?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?!\w)",
    "digits": r"(?<![0-9])[0-9]{7,}+",
}
#: What a text needs at least for a match of each kind; most texts have none of it.
NEEDS = {
    "email": "@[A-Za-z0-9-]",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9]{2}|[0-9][ -][0-9]",
    "phone": r"\+[0-9]",
    "address": r"@|[(\[{]at[)\]}]",
    "number": "[0-9]",
    "local": r"[0-9][\x20.-]\(?[0-9]",
    "digits": "[0-9]{7}",
}
#: Least share of calibration proposals at or above the needed score that lie on strict matches.
PRECISION = 0.9
TREES, DEPTH = 12, 3

_CUE = r"(?i)(?:tel|phone|call|fax|mobile|cell|sms|card|visa|konto|iban|mail|contact|kontakt|reach|write)\W*$"


def _order() -> Column:
    return F.array_position(F.array(*[F.lit(kind) for kind in [*FORMATS, *PROPOSALS]]), F.col("kind"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    """The check of payment card numbers: from the right, every second digit counts twice."""
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    doubled = F.transform(places, lambda i: F.substr(digits, -i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _is_strict() -> Column:
    """Whether a match of a strict format is valid in its values as well."""
    match, kind = F.col("match"), F.col("kind")
    parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
    ip = F.forall(parts, lambda part: (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255))
    digits = _digits(match)
    card = F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    return F.when(kind == "email", True).when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", F.length(digits).between(8, 15)).otherwise(False)


def _features() -> dict[str, Column]:
    """How a proposal is written and what stands beside it; nothing that only a strict match has."""
    match, before, after = F.col("match"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    count = lambda symbols: F.length(F.regexp_replace(match, f"[^{symbols}]+", ""))
    columns = {
        "length": F.length(match),
        "digits": count("0-9"),
        "letters": count("A-Za-z"),
        "dots": count("."),
        "dashes": count("-"),
        "spaces": count(" "),
        "brackets": count("()"),
        "first_group": F.length(F.regexp_extract(match, "^\\W*([0-9]*)", 1)),
        "last_group": F.length(F.regexp_extract(match, "[0-9]*$", 0)),
        "after_cue": before.rlike(_CUE),
        "after_sign": before.rlike("[\"'=:#]\\s*$"),
        "within_word": before.rlike("\\w$") | after.rlike("^\\w"),
    }
    return {f"x_{name}": column.cast("double") for name, column in columns.items()}


def _proposals(found: DataFrame) -> DataFrame:
    """Proposals with their features, the stretch of overlapping spans they are in, and whether a strict match is in it."""
    spans = found.where("kind is not null").withColumn("strict", F.col("is_strict").cast("int"))
    in_row = Window.partitionBy("row").orderBy("start", "end", "kind")
    reached = F.max("end").over(in_row.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
    spans = spans.withColumn("stretch", F.sum("opens").over(in_row.rowsBetween(Window.unboundedPreceding, 0)))
    label = F.max("strict").over(Window.partitionBy("row", "stretch")).cast("double")
    features = _features()
    spans = spans.withColumn("label", label).where(F.col("kind").isin(*PROPOSALS))
    return spans.select("row", "doc_id", "kind", "start", "end", "stretch", "label", *[column.alias(name) for name, column in features.items()])


def _scored(model: GBTClassificationModel, proposals: DataFrame) -> DataFrame:
    return model.transform(proposals).withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def _trained(proposals: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """The trees, and by kind the score a proposal needs; nothing without examples of both classes.

    Four fifths of the documents teach with all their proposals, the others calibrate with all of
    theirs. Proposals with the same features and label count as one that weighs as much as all of them.
    """
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(5)) == 0
    alike = proposals.groupBy(held_out.alias("held_out"), "kind", "features", "label").agg(F.count("*").cast("double").alias("weight"))
    alike = stored(alike, "examples")
    taught = alike.where("not held_out").groupBy("features", "label").agg(F.sum("weight").alias("weight"))
    if taught.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="weight").fit(taught)
    levels = [0.5 + 0.05 * i for i in range(10)]
    above = lambda level: F.when(F.col("score") >= level, F.col("weight"))
    shares = [(F.sum(above(level) * F.col("label")) / F.sum(above(level))).alias(f"s{i}") for i, level in enumerate(levels)]
    needed = {}
    for row in _scored(model, alike.where("held_out")).groupBy("kind").agg(*shares).collect():
        fits = [level for i, level in enumerate(levels) if (row[f"s{i}"] or 0) >= PRECISION]
        if fits:
            needed[row.kind] = fits[0]
    return model, needed


def _added(proposals: DataFrame) -> DataFrame | None:
    """Spans of accepted proposals that touch no strict match; those that overlap become one, named for the best of them."""
    trained = _trained(proposals)
    if trained is None or not trained[1]:
        return None
    model, needed = trained
    level = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(least)) for kind, least in needed.items()])
    accepted = _scored(model, proposals.where("label = 0")).where(F.col("score") >= level)
    best = F.max_by("kind", F.struct("score", F.col("end") - F.col("start"), "kind"))
    return accepted.groupBy("row", "stretch").agg(F.first("doc_id").alias("doc_id"), best.alias("kind"), F.min("start").alias("start"), F.max("end").alias("end"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id and `spans`, an array of (order, start, kind, end) in code points.

    Spans of strict formats are leftmost and do not overlap within a kind; `address`, `number`,
    `local` and `digits` spans are added where no strict one lies. Null and empty texts have no spans. Where no
    document has a strict match, or every proposal lies on one, nothing is added.
    """
    found = pattern_matches(docs, FORMATS | PROPOSALS, around=24, needs=NEEDS)
    found = stored(found.withColumn("is_strict", _is_strict()), "personal-data")
    proposals = _proposals(found)
    vectors = VectorAssembler(inputCols=list(_features()), outputCol="features").transform(proposals)
    proposals = stored(vectors.select("row", "doc_id", "kind", "start", "end", "stretch", "label", "features"), "proposals")
    added = _added(proposals)
    span = F.struct(_order().alias("order"), "start", "kind", "end")
    rows = found.select("row", "doc_id", F.when(F.col("is_strict"), span).alias("span"))
    if added is not None:
        rows = rows.unionByName(added.select("row", "doc_id", span.alias("span")))
    return rows.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list("span")).alias("spans")).drop("row")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and a digest of the spans: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added.

    `base_sha256` is the digest of the strict spans, `spans` lists all of them, both as
    kind:start:end joined by commas.
    """
    strict = F.filter("spans", lambda s: s["order"] <= len(FORMATS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_personal_data(docs).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(written(strict), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(strict)).cast("long").alias("n_added"),
    )
