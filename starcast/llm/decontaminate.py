"""Benchmark decontamination: windows of documents that repeat a benchmark item.

1. A window as similar as asked for lacks at most a known number of an item's
   five-word shingles.  One more than that are looked up for each item, those
   that the fewest items share; every document with a passage holds one of them.
2. Each shingle that such a document shares with the item places an item-sized
   window over it, aligned with the item.  Windows and items get a 64-bit
   SimHash of their words.
3. Fingerprints are cut into RADIUS + 1 bit ranges.  Two that differ in at most
   RADIUS bits agree in at least one range, so an equality join on item and
   range finds every pair within the radius.
4. The pairs are compared exactly: Jaccard similarity of the shingles, each
   weighted by how often it occurs.

An item of fewer than five words is one shingle of its own length: it is found
wherever its words stand in a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.text import whole, windows, word_hashes, words
from starcast.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 16
PUNCTUATION = r"""[.,;:!?"'()\[\]]+"""


def plain_word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, blind to case and punctuation marks."""
    return word_hashes(words(F.regexp_replace(F.lower(text), PUNCTUATION, "")))


def simhash(hashes: str) -> Column:
    """64-bit SimHash of array column `hashes`: bit b is 1 if it is 1 in over half of the values.

    Two bits are counted at once, in the halves of one bigint.
    """
    bits = " | ".join(
        f"shiftleft(CASE WHEN 2 * (shiftrightunsigned(x.halves, {low}) & 4294967295) > size({hashes}) THEN 1L ELSE 0L END, {low})"
        for low in (0, 32))
    return F.expr(f"""
        aggregate(
            transform(sequence(0, 31), b -> struct(b, aggregate({hashes}, 0L,
                (sum, h) -> sum + (shiftrightunsigned(h, b) & {1 + (1 << 32)}L)) AS halves)),
            0L, (mark, x) -> mark | shiftleft({bits}, x.b))""")


def ranges(fingerprint: str, radius: int = RADIUS) -> Column:
    """array<struct<part, bits>>: the fingerprint in radius + 1 bit ranges."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[
        F.struct(F.lit(k).alias("part"), F.shiftrightunsigned(fingerprint, low)
                 .bitwiseAND(F.lit((1 << high - low) - 1).cast("long")).alias("bits"))
        for k, (low, high) in enumerate(zip(edges, edges[1:]))])


def _numbered(shingles: str) -> Column:
    """The shingles with repeats told apart, so that set sizes count occurrences."""
    return F.expr(f"""
        CASE WHEN size(array_distinct({shingles})) = size({shingles}) THEN {shingles}
        ELSE transform({shingles}, (g, i) ->
            CASE WHEN array_position({shingles}, g) = i + 1 THEN g
            ELSE xxhash64(g, size(filter(slice({shingles}, 1, i), x -> x = g))) END) END""")


def _rarest(places: DataFrame, similarity: float) -> DataFrame:
    """(item, size, gram): so many shingles of each item that a similar window holds one of them.

    Of n shingles, a window may lack (1 - similarity) * n.
    """
    shared = places.groupBy("size", "gram").agg(F.count_distinct("item").alias("items"))
    rare = Window.partitionBy("item").orderBy("items", "gram")
    return (places.join(shared, ["size", "gram"]).withColumn("rank", F.row_number().over(rare))
            .where(F.col("rank") <= F.floor((1 - similarity) * F.col("n_grams") + 1e-9) + 1)
            .select("item", "size", "gram").distinct())


def _shingles(texts: DataFrame, hashes: str, sizes: list[int]) -> DataFrame:
    """(text_md5, length, size, position, gram) for every run of each of the `sizes` in array column `hashes`."""
    tables = [texts.select("text_md5", F.size(hashes).alias("length"), F.lit(size).alias("size"),
                           F.posexplode(windows(hashes, size)).alias("position", "gram")) for size in sizes]
    return reduce(DataFrame.unionByName, tables)


def find_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text",
                  similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """(key, item_id, similarity, start_word, n_words): each item found in each document.

    Of several windows that repeat one item, the most similar and then first is
    returned.  Documents and items that are null or have no words match nothing.
    """
    named = materialize(
        benchmark.select(F.col(item_key).alias("item_id"), plain_word_hashes(whole(item_text)).alias("item_words"))
        .where("size(item_words) > 0").withColumn("item", F.xxhash64("item_words")), "named-items")
    items = materialize(
        named.dropDuplicates(["item"]).withColumn("n_words", F.size("item_words"))
        .withColumn("grams", windows("item_words", SHINGLE_WORDS))
        .withColumn("item_shingles", _numbered("grams")).withColumn("item_print", simhash("item_words")), "items")
    places = materialize(
        items.select("item", "n_words", F.least("n_words", F.lit(SHINGLE_WORDS)).alias("size"),
                     F.size("grams").alias("n_grams"), F.posexplode("grams").alias("at", "gram")), "item-shingles")
    sizes = sorted(row.size for row in places.select("size").distinct().collect()) or [SHINGLE_WORDS]

    texts = documents.select(F.col(key).alias("doc_id"), whole(text).alias("body")).withColumn("text_md5", F.md5("body"))
    suspects = materialize(
        _shingles(texts.select("text_md5", plain_word_hashes(F.col("body")).alias("doc_words")), "doc_words", sizes)
        .join(materialize(_rarest(places, similarity), "rare-shingles"), ["size", "gram"])
        .select("text_md5", "item").distinct(), "suspects")
    held = materialize(texts.join(suspects.select("text_md5").distinct(), "text_md5"), "suspect-texts")
    bodies = materialize(held.groupBy("text_md5").agg(F.first("body").alias("body"))
                         .select("text_md5", plain_word_hashes(F.col("body")).alias("doc_words")), "suspect-words")
    placed = materialize(
        suspects.join(places, "item").join(_shingles(bodies, "doc_words", sizes), ["text_md5", "size", "gram"])
        .select("text_md5", "item", "n_words", F.greatest(F.lit(0), F.least(
            F.col("position") - F.col("at"), F.col("length") - F.col("n_words"))).alias("start")).distinct(), "placed-windows")
    window = materialize(
        placed.select("text_md5", "n_words", "start").distinct().join(bodies, "text_md5")
        .withColumn("window", F.slice("doc_words", F.col("start") + 1, F.col("n_words")))
        .withColumn("window_print", simhash("window")).withColumn("window_grams", windows("window", SHINGLE_WORDS))
        .select("text_md5", "n_words", "start", "window_print", _numbered("window_grams").alias("shingles")), "windows")

    place = ["text_md5", "n_words", "start"]
    near = (placed.join(window.select(*place, "window_print"), place)
            .withColumn("range", F.explode(ranges("window_print", radius)))
            .join(items.select("item", "item_print", F.explode(ranges("item_print", radius)).alias("range")), ["item", "range"])
            .where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= radius)
            .select(*place, "item").distinct())
    both = F.size(F.array_intersect("shingles", "item_shingles"))
    best = (near.join(window, place)
            .join(items.select("item", "item_shingles"), "item")
            .withColumn("similarity", both / (F.size("shingles") + F.size("item_shingles") - both))
            .where(F.col("similarity") >= similarity)
            .join(named.select("item", "item_id").distinct(), "item")
            .groupBy("text_md5", "item_id").agg(F.max(F.struct(
                "similarity", (-F.col("start")).alias("before"), "n_words")).alias("best")))
    return (held.select("doc_id", "text_md5").join(materialize(best, "passages"), "text_md5")
            .select(F.col("doc_id").alias(key), "item_id", "best.similarity",
                    (-F.col("best.before")).alias("start_word"), "best.n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = find_passages(documents, benchmark, key, **options).select(F.col(key).alias("__found")).distinct()
    return documents.join(found, F.col(key).eqNullSafe(F.col("__found")), "left_anti")
