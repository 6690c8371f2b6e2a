"""Mixing sources to target weights under a token budget.

The budget flows down a tree of domain, language and source.  Each node gives
its children shares in proportion to their weights, but never more than the
tokens below them allow over the permitted epochs.  What a short child leaves
goes to its siblings; only when all of them are full does the shortage appear
one level higher, because a parent's own capacity is the sum of its children's.

A leaf then takes whole epochs as long as its budget lasts, and of the last one
a prefix in a seeded hash order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.text import WORD, whole
from starcast.session import materialize

BUCKETS = 4096    # hash ranges per leaf; only the one that holds the cut is sorted
TREE = ("domain", "lang", "source")


def share_out(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Adds `share`: each node's part of its parent's `total`, by weight up to capacity.

    Children fill up in the order of capacity per weight.  If child i is the
    first that stays open, the water level is what the fuller ones before it
    leave, spread over the weights from i on.  Computed for every i, this rises
    up to the first open child and falls after it, so the level is its maximum.
    """
    family = Window.partitionBy(*parents)
    filling = family.orderBy(F.try_divide("capacity", "weight"), "capacity", "weight")
    full_before = F.coalesce(F.sum("capacity").over(
        filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (nodes.withColumn("__level", F.try_divide(F.col("total") - full_before, open_weight))
            .withColumn("share", F.greatest(F.lit(0.0), F.least(
                "capacity", F.max("__level").over(family) * F.col("weight"))))
            .drop("__level"))


def leaf_budgets(leaves: DataFrame, weights: DataFrame | None, budget_share: float, max_epochs: int) -> DataFrame:
    """`leaves` (TREE columns, tokens) with `budget`, the tokens each leaf may give.

    `weights` has level, name and weight: the target of the node `name` among
    its siblings at `level` (one of TREE).  A node without a weight has 1; one
    with weight 0, and all below it, gives nothing.
    """
    tree = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    for level in TREE:
        if weights is None:
            tree = tree.withColumn(f"{level}_weight", F.lit(1.0))
        else:
            own = weights.where(F.col("level") == level).groupBy(F.col("name").alias(level)).agg(
                F.max(F.col("weight").cast("double")).alias(f"{level}_weight"))
            tree = tree.join(own, level, "left").withColumn(
                f"{level}_weight", F.greatest(F.coalesce(f"{level}_weight", F.lit(1.0)), F.lit(0.0)))
        tree = tree.withColumn("capacity", F.when(F.col(f"{level}_weight") > 0, F.col("capacity")).otherwise(0.0))
    tree = tree.withColumn("root", F.lit(0))
    given = tree.groupBy("root").agg((F.sum("tokens") * F.lit(budget_share)).cast("double").alias("total"))
    for depth, level in enumerate(TREE):
        parents, own = ["root", *TREE[:depth]], ["root", *TREE[:depth + 1]]
        nodes = tree.groupBy(*own).agg(F.sum("capacity").alias("capacity"), F.max(f"{level}_weight").alias("weight"))
        given = share_out(nodes.join(given, parents), parents).select(*own, F.col("share").alias("total"))
    return leaves.join(given.withColumnRenamed("total", "budget").drop("root"), list(TREE))


def weight_table(spark: SparkSession, weights: Mapping[tuple[str, str], float]) -> DataFrame:
    """The target weights {(level, name): weight} as a table for `leaf_budgets`."""
    rows = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
        for (level, name), weight in weights.items()])).alias("node"))
    return rows.select("node.*")


def tree_columns(domain: Column | None, lang: str, source: str) -> list[Column]:
    """The TREE columns of a document; nulls count as ''."""
    blank = lambda column: F.coalesce(column.cast("string"), F.lit(""))
    domain = F.regexp_extract(blank(F.col(source)), r"^\p{L}*", 0) if domain is None else blank(domain)
    return [domain.alias("domain"), blank(F.col(lang)).alias("lang"), blank(F.col(source)).alias("source")]


def tokens_of(text: str) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def choose_epochs(documents: DataFrame, weights: DataFrame | None = None, key: str = "doc_id",
                  text: str = "text", domain: Column | None = None, lang: str = "lang",
                  source: str = "source", budget_share: float = 1.0, max_epochs: int = 4,
                  seed: int = 0) -> DataFrame:
    """The key, tree columns, n_tokens and `epochs` (0 and up) of every document.

    The budget is `budget_share` of all tokens.  `domain` defaults to the
    letters that a source's name starts with.  Null tree values count as ''.
    Rows of one key in a leaf stand together in the seeded order, so repeated
    rows are taken or left as one.  The document in which the budget ends is
    taken.  A text without words costs nothing and comes with the first epoch.
    """
    rows = materialize(documents.select(
        F.col(key).alias("__key"), *tree_columns(domain, lang, source), tokens_of(text).alias("n_tokens")), "mix-rows")
    leaves = rows.groupBy(*TREE).agg(F.sum("n_tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, weights, budget_share, max_epochs)
    # budget = whole epochs * tokens + rest
    plan = materialize(budgets.select(
        *TREE, F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens")))
        .otherwise(1).cast("int").alias("whole"),
        F.when(F.col("tokens") > 0, F.col("budget") - F.floor(F.col("budget") / F.col("tokens")) * F.col("tokens"))
        .otherwise(0.0).alias("rest")), "mix-plan")
    # The order of the epoch that is only partly taken.
    drawn = (rows.join(plan, list(TREE))
             .withColumn("order", F.xxhash64(F.lit(seed), F.col("whole"), F.col("__key")))
             .withColumn("bucket", F.shiftrightunsigned("order", 64 - BUCKETS.bit_length() + 1)))
    partly = drawn.where("rest > 0")
    running = Window.partitionBy(*TREE).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cut_bucket = (partly.groupBy(*TREE, "rest", "bucket").agg(F.sum("n_tokens").alias("tokens"))
                  .withColumn("before", F.coalesce(F.sum("tokens").over(running), F.lit(0)))
                  .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
                  .select(*TREE, "bucket", "before"))
    within = Window.partitionBy(*TREE).orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    cuts = materialize(
        partly.join(cut_bucket, [*TREE, "bucket"])
        .groupBy(*TREE, "rest", "before", "order").agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .where(F.col("start") < F.col("rest"))
        .groupBy(*TREE).agg(F.max("order").alias("last")), "mix-cuts")
    cuts = cuts.select(*TREE, "last", F.shiftrightunsigned("last", 64 - BUCKETS.bit_length() + 1).alias("last_bucket"))
    taken = ((F.col("bucket") < F.col("last_bucket"))
             | ((F.col("bucket") == F.col("last_bucket")) & (F.col("order") <= F.col("last"))))
    first = F.when((F.col("n_tokens") == 0) & (F.col("whole") == 0), 1).otherwise(0)
    return (drawn.join(cuts, list(TREE), "left")
            .select(F.col("__key").alias(key), *TREE, "n_tokens",
                    (F.col("whole") + F.greatest(F.coalesce(taken, F.lit(False)).cast("int"), first)).alias("epochs")))


def mix_documents(documents: DataFrame, key: str = "doc_id", domain: Column | None = None, lang: str = "lang",
                  source: str = "source", **options) -> DataFrame:
    """The chosen documents with all their columns, once for each epoch they are in.

    Rows that share a key are judged by their own leaf of the tree.
    """
    chosen = (choose_epochs(documents, key=key, domain=domain, lang=lang, source=source, **options).where("epochs > 0")
              .select(F.struct(*TREE).alias("__leaf"), F.col(key).alias("__chosen"), "epochs")
              .groupBy("__leaf", "__chosen").agg(F.max("epochs").alias("__epochs")))
    return (documents.withColumn("__own", F.struct(*tree_columns(domain, lang, source)))
            .join(chosen, F.col(key).eqNullSafe(F.col("__chosen")) & (F.col("__own") == F.col("__leaf")))
            .withColumn("__epoch", F.explode(F.sequence(F.lit(1), "__epochs"))).select(*documents.columns))
