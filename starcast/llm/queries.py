"""Queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import (
    chat_format,
    column_blocks,
    decontaminate,
    html_text,
    lattice_lm,
    line_quality,
    mixing,
    ngram_join,
    personal_data,
    shard_tree,
    suffix_repeats,
    toxic_segments,
    whitening,
)


# Target weights of the training mix; all other nodes weigh 1.  The tables name no
# domain, so a hash of the source's name stands for one of four.
MIX_WEIGHTS = {("domain", "0"): 2.0, ("domain", "3"): 0.5, ("lang", "en"): 3.0, ("lang", "es"): 0.5, ("source", "src0"): 0.5}


def mix_domain() -> Column:
    return F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(4))


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def line_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition measures of every document and the verdict of the line rules."""
    return line_quality.judge_documents(_table(spark, sf_dir, "documents")).select(
        "doc_id", *[F.col(f"rules.{c}") for c in (*line_quality.MEASURES, "base_failed", "kept", "removed_chars")])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Epochs of every document when domains, languages and sources share the tokens by MIX_WEIGHTS."""
    return mixing.choose_epochs(_table(spark, sf_dir, "documents"), mixing.weight_table(spark, MIX_WEIGHTS),
                                domain=mix_domain(), budget_share=1.0, max_epochs=4)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document repeats, exactly or nearly."""
    return decontaminate.find_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def shard_slots(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    tree = shard_tree.even_tree(shards)
    grown = shard_tree.shard_of(F.col("doc_id"), shard_tree.with_new_region(tree))
    return (shard_tree.shard_documents(_table(spark, sf_dir, "documents"), tree)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"), grown.alias("grown_shard")))


def near_duplicate_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies of every document and how many documents it resembles."""
    return ngram_join.near_duplicates(_table(spark, sf_dir, "documents"))


def lattice_scores(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every document; a tenth of them, by a hash of the id, is held out."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (lattice_lm.score_documents(documents, ~held_out, vocabulary)
            .select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic; a third of them, by a hash of the id, is held out."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxic_segments.train(documents, _table(spark, sf_dir, "labels"), ~held_out)
    return toxic_segments.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much of each fixed kind."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "id")
    return found.select("doc_id", *[f"n_{kind}" for kind in personal_data.BASE],
                        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), "n_id", F.size("spans").cast("long").alias("n_spans"))


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the learnt text of each conversation, read back from its training text."""
    shown = (chat_format.format_conversations(turns)
             .withColumn("formatted", chat_format.training_text()).withColumn("learnt", chat_format.learnt_text())
             .withColumn("turns", chat_format.read_back(F.col("formatted"))))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return shown.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "broken_at")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return (html_text.extract_text(_table(spark, sf_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding after three rounds of k-means with 16 centroids."""
    found = column_blocks.cluster_vectors(_table(spark, sf_dir, "embeddings"))
    written = F.array_join(F.transform("clustering.centroid", lambda x: x.cast("string")), ",")
    return found.select("vec_id", *[f"clustering.{c}" for c in ("cluster", "distance", "cluster_inertia", "inertia")],
                        F.sha2(written.cast("binary"), 256).alias("centroid_sha256"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's whitened value along each leading component, one row per component."""
    found = whitening.whiten_vectors(_table(spark, sf_dir, "embeddings"))
    return (found.select("vec_id", "whitening", F.posexplode("whitening.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "whitening.n", "whitening.deviation", "whitened",
                    F.col("whitening.explained")[F.col("at")].alias("explained"), "whitening.identity_error"))


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of the rest."""
    return suffix_repeats.remove_repeats(_table(spark, sf_dir, "documents")).select(
        "doc_id", *[f"rest.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])
