"""Benchmark passages in training documents, found with a positional inverted index.

The index holds a posting (term, document, place) for every occurrence of a word that some
benchmark item uses. A posting of a term, moved back by the term's place in an item, says where the
whole item would start. Exact phrases are sought where the two rarest terms of a window of the item
agree on a start. Proximity matches may lack any of the item's words, up to a share, so they are
sought where two of its rarest terms agree, out of two more than may be lacking. The lists of all
the item's terms are then intersected with these starts. Places that match in a row make exact
phrases; places that match within a small slip make proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import keyed, row_key, rows_of, stored, text_or_empty
from shelfline.llm.text_columns import ascii_lower

WINDOW = 13
SLIP = 1
NEAR_SHARE = 0.8

#: Letters and digits of ASCII and every character beyond it, after lower-casing.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_END = ""


def words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD), F.lit(0))


def benchmark_terms(benchmark: DataFrame) -> DataFrame:
    """(item, item_id, size, place, term) for each word of each benchmark text."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).withColumn("item", row_key("item_id", "text")).distinct()
    items = items.withColumn("words", words(F.col("text"))).withColumn("size", F.size("words"))
    return items.select("item", "item_id", "size", F.posexplode("words").alias("place", "term"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored postings (term, key, place) of `docs` (key, text) for the words in `terms`.

    Each document also has one posting of the empty term, at the place after its last word.
    """
    vocabulary = stored(terms.select("term").union(terms.sparkSession.createDataFrame([(_END,)], "term string")).distinct(), "vocabulary")
    tokens = docs.select("key", F.posexplode(F.concat(words(F.col("text")), F.array(F.lit(_END)))).alias("place", "term"))
    return stored(tokens.join(vocabulary, "term").select("term", "key", "place"), "postings")


def _phrase_starts(index: DataFrame, rated: DataFrame, window: int) -> DataFrame:
    """(key, item, start) where the two rarest terms of one of the item's windows stand in place."""
    length = F.least(F.lit(window), F.col("size"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(Window.currentRow, window - 1)
    pair = F.slice(F.array_sort(F.collect_list("rarity").over(ahead)), 1, 2)
    windows = rated.withColumn("pair", pair).where(F.col("place") + length <= F.col("size"))
    anchors = stored(windows.select("item", F.get("pair", F.lit(0)).alias("first"), F.get("pair", F.lit(1)).alias("second")).distinct(), "anchors")

    found = index.join(anchors, F.col("term") == F.col("first.term"))
    found = found.select("key", "item", (F.col("place") - F.col("first.place")).alias("start"), "second").distinct()
    second = index.join(anchors.select(F.col("second.term").alias("term")).distinct(), "term", "left_semi")
    both = found.where("second is not null").select("key", "item", "start", (F.col("start") + F.col("second.place")).alias("place"), F.col("second.term").alias("term"))
    both = both.join(second, ["key", "place", "term"]).select("key", "item", "start")
    return both.unionByName(found.where("second is null").select("key", "item", "start"))


def _near_starts(index: DataFrame, rated: DataFrame, share: float) -> DataFrame:
    """(key, item, start) of every place where `share` of the item's words can stand within SLIP.

    If m words may be missing, at least two of any m + 2 are there; the rarest have the fewest postings.
    """
    needed = F.ceil(share * F.col("size"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("rarity"))
    seeds = rated.withColumn("rank", rank).where(F.col("rank") <= F.col("size") - needed + 2)
    seeds = stored(seeds.select("item", "term", F.col("place").alias("item_place"), F.least(needed, F.lit(2)).alias("enough")), "seeds")
    starts = F.explode(F.array(*[F.col("place") - F.col("item_place") - s for s in range(-SLIP, SLIP + 1)]))
    found = index.join(seeds, "term").select("key", "item", "enough", "item_place", starts.alias("start"))
    agreed = found.groupBy("key", "item", "enough", "start").agg(F.min("item_place").alias("low"), F.max("item_place").alias("high"))
    return agreed.where("enough < 2 or low < high").select("key", "item", "start")


def _aligned(index: DataFrame, terms: DataFrame, window: int, share: float = NEAR_SHARE) -> DataFrame:
    """Places where an item's terms occur, as (key, item, item_id, size, start, place, slip)."""
    counts = terms.select("term").distinct().join(index.groupBy("term").agg(F.count("*").alias("n")), "term", "left")
    rated = stored(terms.join(counts, "term").withColumn("rarity", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place")), "rated")
    starts = stored(_phrase_starts(index, rated, window).unionByName(_near_starts(index, rated, share)).distinct(), "starts")
    keys = stored(starts.select("key").distinct(), "candidates")

    slips = F.explode(F.array(*[F.lit(s) for s in range(-SLIP, SLIP + 1)]))
    expected = starts.join(terms, "item").withColumn("slip", slips)
    expected = expected.withColumnRenamed("place", "item_place").withColumn("place", F.col("start") + F.col("item_place") + F.col("slip"))
    candidates = index.join(keys, "key", "left_semi").where(F.col("term") != _END)
    return stored(candidates.join(expected, ["key", "place", "term"]).select("key", "item", "item_id", "size", "start", F.col("item_place").alias("place"), "slip").distinct(), "aligned")


def phrase_matches(aligned: DataFrame, window: int = WINDOW) -> DataFrame:
    """Exact matches (key, item_id, first, last): document places covered by windows of one item."""
    exact = aligned.where("slip = 0")
    run = F.col("place") - F.row_number().over(Window.partitionBy("key", "item", "start").orderBy("place"))
    runs = exact.withColumn("run", run).groupBy("key", "item", "item_id", "start", "size", "run").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    whole = F.col("high") - F.col("low") + 1 >= F.least(F.lit(window), F.col("size"))
    return runs.where(whole).select("key", "item_id", (F.col("start") + F.col("low")).alias("first"), (F.col("start") + F.col("high")).alias("last"))


def proximity_matches(aligned: DataFrame, share: float = NEAR_SHARE) -> DataFrame:
    """Items (key, item_id) of which at least `share` of the words stand within SLIP of their places."""
    found = aligned.groupBy("key", "item", "item_id", "start", "size").agg(F.countDistinct("place").alias("n"))
    return found.where(F.col("n") >= share * F.col("size")).select("key", "item_id").distinct()


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document row with its overlap with the benchmark.

    Columns: doc_id, n_words, n_hit (words inside an occurrence of a window of `window` item words,
    or of a whole shorter item), n_items (items with such an occurrence), items_sha256 (their ids,
    sorted as strings and comma-joined), contaminated (a twentieth of the words or more are hit),
    n_near_items (items with a proximity match). A null text has no words. An item without an id
    marks words as hit but is not counted or listed.
    """
    own = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", row_key("doc_id", "text"))
    terms = stored(benchmark_terms(benchmark), "terms")
    index = positional_index(own.select("key", "text"), terms)
    aligned = _aligned(index, terms, window)
    phrases = stored(phrase_matches(aligned, window), "phrases")

    hit = phrases.select("key", F.explode(F.sequence("first", "last")).alias("place")).distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    names = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    items = phrases.groupBy("key").agg(names.alias("items"))
    near = proximity_matches(aligned).groupBy("key").agg(F.countDistinct("item_id").alias("n_near_items"))
    found = hit.join(items, "key").join(near, "key", "full")
    sizes = index.where(F.col("term") == _END).groupBy("key").agg(F.max("place").alias("n_words"))
    found = sizes.join(found, "key", "left")

    none = F.coalesce("n_hit", F.lit(0)).cast("long")
    return own.select("doc_id", "key").join(found, "key").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        none.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((none > 0) & (20 * none >= F.col("n_words"))).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return rows_of(docs, benchmark_overlap(keyed(docs), benchmark).where("not contaminated"))
