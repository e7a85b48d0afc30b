"""Secrets in documents: known shapes, and strings that pass a battery of randomness tests.

Assignments to password-like names, access key ids and long hexadecimal runs are found by their
shape. Any other long token is taken for a secret when it looks like random data in the encoding
its characters suggest. Three tests judge that: a chi-squared test of how evenly the alphabet is
used, a runs test and a test of correlation between neighbours.

Random tokens have evenly spread p-values, ordinary strings have small ones, and the shorter a
string is the more often it passes by chance. The share of false finds is therefore estimated for
each encoding and length class, together with the next shorter and longer class, from the surplus of
p-values below one half over those above, and the level that a token must pass rises until that share
is small enough. Every different token counts once, so copies of a text change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import stored
from shelfline.llm.text_columns import pattern_matches

#: Kinds found by shape, in the order in which spans with the same start are listed.
SHAPES = {
    "assign": r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{24,}+",
}
TOKEN = r"[A-Za-z0-9+/_-]{20,}+"
FALSE_FINDS = 0.05
LEAST_P = 0.05

_ENCODINGS = {
    "hex": ("^[0-9a-f]+$", "0123456789abcdef"),
    "hex_upper": ("^[0-9A-F]+$", "0123456789ABCDEF"),
    "base32": ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": ("[+/]", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    "base64url": ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
}
_BINS = 16


def _valid_shape() -> Column:
    value = F.regexp_extract("match", SHAPES["assign"], 2)
    access = (F.col("kind") == "access") & (F.length("match") >= 20)
    return ((F.col("kind") == "assign") & (F.length(value) >= 6)) | access | F.col("kind").isin("hex", "random")


def _normal_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (logistic approximation, within 0.0002)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * F.pow(z, 3))))


def _two_sided(z: Column) -> Column:
    return F.greatest(F.lit(1e-300), 2 * _normal_tail(F.abs(z)))


def randomness(tokens: DataFrame) -> DataFrame:
    """Adds encoding, length_class and p (joint p-value under random data) to rows with `match`."""
    encoding, alphabet = F.lit("base64url"), F.lit(_ENCODINGS["base64url"][1])
    for name, (pattern, symbols) in reversed(_ENCODINGS.items()):
        if pattern:
            fits = F.col("match").rlike(pattern)
            encoding, alphabet = F.when(fits, name).otherwise(encoding), F.when(fits, symbols).otherwise(alphabet)
    coded = tokens.withColumn("encoding", encoding).withColumn("alphabet", alphabet)
    codes = F.expr("transform(filter(split(match, ''), c -> c <> ''), c -> greatest(instr(alphabet, c) - 1, 0))")
    coded = coded.withColumn("codes", codes).withColumn("n", F.size("codes").cast("double"))
    sizes = F.length("alphabet")
    bins = F.expr(f"transform(codes, c -> cast(c * {_BINS} / length(alphabet) as int))")
    coded = coded.withColumn("bins", bins).withColumn("high", F.transform("codes", lambda c: (c >= sizes / 2).cast("int")))
    coded = coded.withColumn("squares", F.expr(f"aggregate(sequence(0, {_BINS - 1}), 0D, (s, b) -> s + pow(size(filter(bins, x -> x = b)), 2))"))
    chi = F.col("squares") * _BINS / F.col("n") - F.col("n")
    df = _BINS - 1
    even = _normal_tail((F.pow(F.greatest(chi, F.lit(0.0)) / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / (2 / (9 * df)) ** 0.5)

    coded = coded.withColumn("ones", F.expr("aggregate(high, 0D, (s, x) -> s + x)")).withColumn("mean", F.expr("aggregate(codes, 0D, (s, x) -> s + x) / n"))
    pairs = "zip_with(slice({0}, 1, size({0}) - 1), slice({0}, 2, size({0}) - 1), (a, b) -> {1})"
    coded = coded.withColumn("changes", F.expr(f"aggregate({pairs.format('high', 'abs(a - b)')}, 1D, (s, x) -> s + x)"))
    product = 2 * F.col("ones") * (F.col("n") - F.col("ones"))
    spread = product * (product - F.col("n")) / (F.col("n") * F.col("n") * (F.col("n") - 1))
    runs = F.when(spread > 0, _two_sided((F.col("changes") - product / F.col("n") - 1) / F.sqrt(spread))).otherwise(F.lit(1e-300))

    together = F.expr(f"aggregate({pairs.format('codes', '(a - mean) * (b - mean)')}, 0D, (s, x) -> s + x)")
    variance = F.expr("aggregate(codes, 0D, (s, x) -> s + (x - mean) * (x - mean))")
    serial = F.when(variance > 0, _two_sided(together / variance * F.sqrt("n"))).otherwise(F.lit(1e-300))

    half = -(F.log(F.greatest(even, F.lit(1e-300))) + F.log(runs) + F.log(serial))
    joint = F.exp(-half) * (1 + half + half * half / 2)
    length_class = F.least(F.floor(F.col("n") / 10), F.lit(10)).cast("int")
    return coded.withColumn("p", joint).withColumn("length_class", length_class).select(*tokens.columns, "encoding", "length_class", "p")


def passing_levels(rated: DataFrame) -> DataFrame:
    """(encoding, length_class, level): the least p-value at which at most FALSE_FINDS of the finds are false."""
    levels = [LEAST_P + 0.05 * i for i in range(10)]
    different = rated.select("encoding", "length_class", "match", "p").dropDuplicates(["match"])
    columns = [F.sum((F.col("p") >= level).cast("long")).alias(f"n{i}") for i, level in enumerate([*levels, 0.5])]
    counts = different.groupBy("encoding", "length_class").agg(*columns)
    near = Window.partitionBy("encoding").orderBy("length_class").rangeBetween(-1, 1)
    counts = counts.select("encoding", "length_class", *[F.sum(f"n{i}").over(near).alias(f"n{i}") for i in range(len(columns))])
    random, chosen = 2 * F.col(f"n{len(levels)}"), F.lit(None).cast("double")
    for i, level in reversed(list(enumerate(levels))):
        false = F.col(f"n{i}") - random * (1 - level)
        chosen = F.when((F.col(f"n{i}") > 0) & (false <= FALSE_FINDS * F.col(f"n{i}")), F.lit(level)).otherwise(chosen)
    return counts.select("encoding", "length_class", chosen.alias("level"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id and `spans`, an array of (start, kind, end) in code points.

    Kinds found by shape are leftmost and do not overlap within a kind. Random tokens are added
    where no shape covers them. Null and empty texts have no spans.
    """
    order = F.array_position(F.array(*[F.lit(k) for k in [*SHAPES, "random"]]), F.col("kind"))
    matches = pattern_matches(docs, SHAPES | {"random": TOKEN}).drop("before", "after")
    found = stored(matches.withColumn("kind", F.when(_valid_shape(), F.col("kind"))).withColumn("order", order), "secrets")
    shapes = found.where("kind <> 'random'")
    tokens = found.where("kind = 'random'")
    covered = shapes.select("row", F.col("start").alias("s"), F.col("end").alias("e"))
    free = tokens.join(covered, (tokens["row"] == covered["row"]) & (F.col("s") < F.col("end")) & (F.col("e") > F.col("start")), "left_anti")
    rated = stored(randomness(free), "tokens")
    passed = rated.join(passing_levels(rated), ["encoding", "length_class"]).where("p >= level")
    span = F.struct("start", "order", "kind", "end")
    spans = shapes.select("row", span.alias("span")).unionByName(passed.select("row", span.alias("span"))).groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    rows = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"))
    return rows.join(spans, "row", "left").select("doc_id", F.coalesce("spans", F.expr("cast(array() as array<struct<start: bigint, order: bigint, kind: string, end: bigint>>)")).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and a digest of the spans: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random.

    `base_sha256` is the digest of the spans found by shape, `spans` lists all of them, both as
    kind:start:end joined by commas.
    """
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return find_secrets(docs).select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in SHAPES],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        count("random").alias("n_random"),
    )
