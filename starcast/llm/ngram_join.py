"""Near-duplicate join: documents whose five-word shingle sets are alike.

1. Every text gets MinHash values, cut into bands.  The numbers of bands and
   rows follow from the recall asked for at the similarity threshold.
2. Texts are shuffled on band hashes.  Each bucket links its members to one of
   them, and connected buckets make up a candidate group; two texts that share
   a band are always in one group.
3. Within a group all pairs are compared on their full shingle sets.  Large
   groups are cut into blocks and each pair of blocks is one unit of work, so
   no task holds a whole group.  Pairs are counted where they are found and
   never written out.

Exact copies are one text with a count, so thousands of copies cost as much as
one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.text import whole
from starcast.operators.graph import connected_components
from starcast.session import discard, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 256
BLOCK_TEXTS = 1000       # texts, and characters of text, that are compared as one block
BLOCK_CHARS = 8_000_000


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL,
                 max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find a pair at `similarity`
    with probability `recall`, within `max_hashes` hash values."""
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        hit = similarity ** rows
        bands = 1 if hit == 1 else math.ceil(math.log(1 - recall) / math.log(1 - hit))
        if bands * rows > max_hashes:
            return best
        best = (bands, rows)
    return best


class _WordHashes(dict):
    """Hashes of words, each computed once per task up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str, size: int, hashes: dict) -> np.ndarray:
    """The distinct hashes of the runs of `size` words, blind to case.

    A text of fewer words has one shingle, all of it; one without words none.
    """
    words = text.lower().encode("utf-8", "surrogatepass").split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(values))
    if not size:
        return values
    runs = np.zeros(len(values) - size + 1, np.uint64)
    for k in range(size):
        runs = (runs ^ values[k:len(values) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def _minhash_bands(batches: Iterator[pa.RecordBatch], bands: int, rows: int, size: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(20)
    masks = random.integers(0, 2 ** 32, bands * rows, np.uint32)[:, None]
    factors = (random.integers(0, 2 ** 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
    hashes = _WordHashes()
    for batch in batches:
        found = []
        for text in batch.column("text"):
            values = (shingles(text.as_py(), size, hashes) >> np.uint64(32)).astype(np.uint32)
            if not len(values):
                found.append([])
                continue
            least = np.full(bands * rows, 2 ** 32 - 1, np.uint32)
            for at in range(0, len(values), 4096):
                np.minimum(least, ((values[at:at + 4096] ^ masks) * factors).min(axis=1), out=least)
            found.append([xxhash.xxh64_intdigest(band.tobytes(), seed=k) - 2 ** 63
                          for k, band in enumerate(least.reshape(bands, rows))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_md5"), pc.utf8_length(batch.column("text")).cast(pa.int64()),
             pa.array(found, pa.list_(pa.int64()))],
            ["doc_id", "text_md5", "chars", "bands"])


def _compare(rows: pd.DataFrame, similarity: float, size: int) -> pd.DataFrame:
    """Links and local roots of the texts of one unit of work.

    `rows` has text_md5, candidates (the group), copies, text and side.  Sides
    0 and 1 are two blocks to be compared with each other; side null means that
    all texts of a group are compared among themselves.
    """
    hashes, out = _WordHashes(), []
    for _, group in rows.groupby("candidates", sort=False):
        sets = [shingles(text, size, hashes) for text in group["text"]]
        lengths = np.array([len(s) for s in sets], np.float32)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            low, high = np.searchsorted(column, (at, at + 4096))
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[owner[low:high], column[low:high] - at] = 1
            common += holds @ holds.T
        linked = common >= similarity * (lengths[:, None] + lengths - common) * (1 - 1e-6)
        np.fill_diagonal(linked, False)
        side = group["side"].to_numpy()
        if side[0] >= 0:
            linked &= side[:, None] != side
        keys = group["text_md5"].to_numpy()
        rank = np.argsort(np.argsort(keys))
        root = rank.copy()
        while True:  # the least rank that links lead to
            near = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
            near = np.minimum(near, near[np.argsort(rank)[near]])
            if (near == root).all():
                break
            root = near
        copies = group["copies"].to_numpy()
        out.append(pd.DataFrame({"text_md5": keys, "root": keys[np.argsort(rank)[root]],
                                 "linked_texts": linked.sum(axis=1), "linked_documents": linked @ copies}))
    return pd.concat(out)


def _classes(documents: DataFrame, key: str, text: str, similarity: float, recall: float, shingle_words: int) -> DataFrame:
    """(doc_id, text_md5, class_id, class_text, n_links, copies) of every document.

    class_id and class_text are the key and the text_md5 of the first document of
    the class, by key with nulls last and then by text_md5.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = documents.select(F.col(key).alias("doc_id"), whole(text).alias("text")).withColumn("text_md5", F.md5("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = materialize(texts.mapInArrow(
        lambda batches: _minhash_bands(batches, bands, rows, shingle_words),
        f"doc_id {id_type}, text_md5 string, chars bigint, bands array<bigint>"), "minhash-bands")
    copies = materialize(signed.groupBy("text_md5").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("chars").alias("chars")), "text-copies")

    # A bucket with two texts or more is known by its least text.  Each text and the
    # least texts of its buckets, one per band, are linked to the smallest of them.
    placed = signed.select("text_md5", F.explode("bands").alias("bucket"))
    buckets = (placed.groupBy("bucket").agg(F.min("text_md5").alias("least"), F.max("text_md5").alias("most"))
               .where("least < most").select("bucket", "least"))
    near = placed.join(buckets, "bucket").groupBy("text_md5").agg(F.collect_set("least").alias("near"))
    edges = near.select(F.array_min("near").alias("a"), F.explode(F.array_union("near", F.array("text_md5"))).alias("b"))
    groups = connected_components(edges)

    # Cut large groups into blocks; pack small ones together.
    placed_texts = materialize(groups.withColumnRenamed("id", "text_md5").join(copies, "text_md5"), "near-texts")
    blocks_of = lambda texts, chars: F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(chars / BLOCK_CHARS), F.lit(1))
    sizes = placed_texts.groupBy("root").agg(blocks_of(F.count("*"), F.sum("chars")).cast("int").alias("blocks"))
    packs = placed_texts.agg(blocks_of(F.count("*"), F.coalesce(F.sum("chars"), F.lit(0)))).head()[0]
    members = materialize(placed_texts.join(sizes, "root").select(
        "text_md5", "copies", F.col("root").alias("candidates"), "blocks",
        F.pmod(F.xxhash64("text_md5"), "blocks").cast("int").alias("block")), "near-groups")
    discard(placed_texts)
    bodies = (texts.select("text_md5", "text").join(members, "text_md5")
              .groupBy("text_md5", "copies", "candidates", "blocks", "block").agg(F.first("text").alias("text")))
    small = F.col("blocks") == 1
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = (bodies.withColumn("other", other).select(
        "text_md5", "copies", "candidates", "text",
        F.when(small, F.pmod(F.xxhash64("candidates"), F.lit(packs)).cast("string"))
        .otherwise(F.col("candidates")).alias("unit"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        F.when(small | (F.col("block") == F.col("other")), -1)
        .otherwise((F.col("block") > F.col("other")).cast("int")).alias("side")))
    compared = materialize(units.groupBy("unit", "low", "high").applyInPandas(
        lambda rows: _compare(rows, similarity, shingle_words),
        "text_md5 string, root string, linked_texts bigint, linked_documents bigint"), "near-links")
    discard(members)

    classes = connected_components(compared.select(F.col("root").alias("a"), F.col("text_md5").alias("b")))
    first = (classes.join(copies, classes["id"] == copies["text_md5"])
             .groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_md5")).alias("first")))
    links = compared.groupBy("text_md5").agg(F.sum("linked_documents").alias("links"))
    found = materialize(
        copies.join(links, "text_md5", "left")
        .join(classes.join(first, "root").select(F.col("id").alias("text_md5"), "first"), "text_md5", "left")
        .select("text_md5", F.when(F.col("first").isNull(), F.col("first_id")).otherwise(F.col("first.first_id")).alias("class_id"),
                F.coalesce("first.text_md5", "text_md5").alias("class_text"), "copies",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "near-classes")
    discard(copies, compared)
    return signed.select("doc_id", "text_md5").join(found, "text_md5")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY, recall: float = RECALL,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, class_id, n_links, n_copies) of every document.

    class_id is the least key among the documents that chains of similar texts
    connect; n_links counts the other documents whose Jaccard similarity is at
    least `similarity`, n_copies those with the very same text, itself
    included.  Null texts count as empty; texts without words are linked to
    nothing but are copies of each other.  An empty table gives no rows.
    """
    return _classes(documents, key, text, similarity, recall, shingle_words).select(
        F.col("doc_id").alias(key), "class_id", "n_links", F.col("copies").alias("n_copies"))


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                     recall: float = RECALL, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each class, with all its columns.

    It is the one with the least key, nulls last; of rows that share key and text
    any one stays.
    """
    kept = (_classes(documents, key, text, similarity, recall, shingle_words)
            .where(F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_md5") == F.col("class_text")))
            .select(F.col("text_md5").alias("__text_md5"), F.col("doc_id").alias("__kept")).distinct())
    return (documents.withColumn("__text_md5", F.md5(whole(text))).join(kept, "__text_md5")
            .where(F.col(key).eqNullSafe(F.col("__kept")))
            .dropDuplicates(["__text_md5"]).select(*documents.columns))
