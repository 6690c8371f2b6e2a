"""Quality rules: lines that too many documents of a host share are removed.

Boilerplate such as licence lines, menus and slogans recurs in documents that
are otherwise unrelated.  The rules hash every normalised line, count per host
the distinct documents that hold it, remove the lines above the limit and
reject documents that lose most of their text that way.

Copies must not count as many documents, or every line of a text with a
thousand near copies would be taken for boilerplate and all its copies would be
lost.  What tells them from unrelated pages is the text that is a document's
own: three-word windows that few documents of the host hold.  From a sample of
its windows, a document with enough text of its own counts by the least hash of
that text, however much boilerplate surrounds it.  One with less is a near copy
and counts by the least hash of what it shares, as the other copies do.  A line
is boilerplate only if these sketches reach the limit and are at least half as
many as its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.text import WORD, whole, windows, word_hashes, words
from starcast.session import discard, materialize

SYMBOLS = "[#*$%&|<>]"
LINE_DOCUMENTS = 10      # a line in at least so many distinct documents of a host goes
DEPLETED_SHARE = 0.5     # a document that loses more than this share of its text goes
MIN_WORDS = 50
REPEAT_PERCENT = 50
SAMPLE_WINDOWS = 64      # windows with the least hashes that stand for a document
# Own windows from which a document is no near copy.  Changing every 45th word
# makes 7%, and a similarity of 0.8 between sets of five-word windows.
OWN_PERCENT = 7

# Working columns; the names are unlikely in a caller's table.
HOST, KEY, BODY = "__line_host", "__line_text_md5", "__line_body"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words() -> Column:
    """Words inside three-word windows that occur twice or more, from `grams`.

    Sorting (hash, position) brings equal windows together.  Most texts have no
    repeated window, which the distinct count tells without a sort.
    """
    return F.expr("""
        CASE WHEN n_words < 3 OR size(array_distinct(grams)) = size(grams) THEN 0L
        ELSE size(array_distinct(flatten(transform(
            filter(sorted, (x, i) -> x.gram = get(sorted, i - 1).gram OR x.gram = get(sorted, i + 1).gram),
            x -> array(x.at, x.at + 1, x.at + 2))))) END""").cast("long")


def _measured(texts: DataFrame) -> DataFrame:
    """Adds MEASURES, a `sample` of the windows and `lines` to rows with a `body`."""
    return (
        texts
        .withColumn("hashes", word_hashes(words(F.col("body"))))
        .withColumn("n_words", F.size("hashes").cast("long"))
        .withColumn("grams", windows("hashes", 3))
        .withColumn("sorted", F.expr(
            "CASE WHEN size(array_distinct(grams)) < size(grams)"
            " THEN sort_array(transform(grams, (g, i) -> struct(g AS gram, i AS at))) END"))
        .withColumn("n_repeat_words", _repeated_words())
        .withColumn("sample", F.slice(F.sort_array(F.array_distinct("grams")), 1, SAMPLE_WINDOWS))
        .withColumn("word_chars", F.length(F.regexp_replace("body", r"[\x20\x09-\x0D]+", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count("body", F.lit(SYMBOLS)).cast("long"))
        .withColumn("written", F.filter(F.split("body", "\n", -1), lambda line: line.rlike(WORD)))
        .withColumn("n_dup_lines", (F.size("written") - F.size(F.array_distinct("written"))).cast("long"))
        .withColumn("lines", F.transform("written", lambda line: F.struct(
            normal_line(line).alias("line"), F.length(line).cast("long").alias("chars"))))
    )


def normal_line(line: Column) -> Column:
    """Hash of a line, blind to case and the white space around it, and to digits if it has letters.

    "Page 3 of 10" is thus the same line on every page, while rows of numbers differ.
    """
    bare = F.regexp_replace(F.lower(line), r"^\s+|\s+$", "")
    return F.xxhash64(F.when(line.rlike(r"\p{L}"), F.regexp_replace(bare, r"[0-9]", "")).otherwise(bare))


def _keyed(documents: DataFrame, text: str, host: str) -> DataFrame:
    return (documents.withColumn(HOST, F.coalesce(F.col(host).cast("string"), F.lit("")))
            .withColumn(BODY, whole(text)).withColumn(KEY, F.md5(BODY)))


def _sketches(profile: DataFrame, asked: DataFrame, line_documents: int) -> DataFrame:
    """(text, sketch) of the texts in `asked`: `sketch` is alike for near copies only.

    Windows that `line_documents` or more texts of a host hold are shared, all
    others are a text's own.
    """
    texts = profile.select("text", F.transform("sample", lambda gram: F.xxhash64("host", gram)).alias("sample"))
    common = (texts.select(F.explode("sample").alias("gram")).groupBy("gram").count()
              .where(F.col("count") >= line_documents).select("gram"))
    asked = texts.join(asked, "text", "left_semi")
    shared = (asked.select("text", F.explode("sample").alias("gram")).join(common, "gram")
              .groupBy("text").agg(F.collect_list("gram").alias("shared")))
    own = F.array_except("sample", F.coalesce("shared", F.array().cast("array<bigint>")))
    return asked.join(shared, "text", "left").select(
        "text", F.coalesce(F.when(100 * F.size(own) >= OWN_PERCENT * F.size("sample"), F.array_min(own))
                           .otherwise(F.array_min("shared")), F.lit(0).cast("long")).alias("sketch"))


def document_rules(documents: DataFrame, text: str = "text", host: str = "source",
                   line_documents: int = LINE_DOCUMENTS,
                   depleted_share: float = DEPLETED_SHARE) -> DataFrame:
    """One row per distinct (host, text), keyed by `host` and `text_md5`.

    Columns: MEASURES; removed_chars, the length of the lines above the limit;
    removed_lines, their hashes; base_failed (under 50 words, or over half of
    the words in repeated three-word windows); kept.  A null text counts as
    empty and fails; null hosts form one host.  An empty table gives no rows.
    """
    profile = materialize(
        _measured(_keyed(documents, text, host)
                  .select(F.col(HOST).alias("host"), F.col(BODY).alias("body"), F.col(KEY).alias("text_md5")))
        .select("host", "text_md5", *MEASURES, "sample", "lines")
        .dropDuplicates(["host", "text_md5"]), "line-profile")
    profile = profile.withColumn("text", F.xxhash64("host", "text_md5"))
    # Only lines in enough texts of a host can be boilerplate; the sketches tell which are.
    lines = profile.select("text", "host", F.inline("lines")).withColumn("place", F.xxhash64("host", "line"))
    often = (profile.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
             .groupBy(F.xxhash64("host", "line").alias("place")).count()
             .where(F.col("count") >= line_documents).select("place"))
    recurring = materialize(lines.join(often, "place").groupBy("text", "place", "line")
                            .agg(F.sum("chars").alias("chars")), "recurring-lines")
    frequent = (recurring.join(_sketches(profile, recurring.select("text"), line_documents), "text")
                .groupBy("place", "sketch").agg(F.count("*").alias("texts"))
                .groupBy("place").agg(F.count("*").alias("sketches"), F.sum("texts").alias("texts"))
                .where((F.col("sketches") >= line_documents) & (2 * F.col("sketches") >= F.col("texts"))).select("place"))
    removed = materialize(recurring.join(frequent, "place").groupBy("text").agg(
        F.sum("chars").alias("removed_chars"), F.collect_set("line").alias("removed_lines")), "removed-lines")
    discard(recurring)
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words")))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["chars"])
    return (profile.select("text", "host", "text_md5", *MEASURES, chars.alias("chars")).join(removed, "text", "left")
            .withColumn("removed_chars", F.coalesce("removed_chars", F.lit(0).cast("long")))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed_chars") <= depleted_share * F.col("chars")))
            .drop("text", "chars"))


def judge_documents(documents: DataFrame, text: str = "text", host: str = "source", into: str = "rules",
                    **limits) -> DataFrame:
    """Each document's columns with the columns of `document_rules` as one more, the struct `into`."""
    rules = document_rules(documents, text, host, **limits)
    verdicts = rules.select(F.col("host").alias(HOST), F.col("text_md5").alias(KEY),
                            F.struct(*[c for c in rules.columns if c not in ("host", "text_md5")]).alias(into))
    return _keyed(documents, text, host).join(verdicts, [HOST, KEY], "left").drop(HOST, KEY, BODY)


def clean_documents(documents: DataFrame, text: str = "text", host: str = "source", **limits) -> DataFrame:
    """The kept documents, without the lines above the limit; same columns.

    A text that loses no line stays as it is, byte for byte.
    """
    bad = F.col("__rules.removed_lines")
    rest = F.array_join(F.filter(F.split(F.col(text), "\n", -1),
                                 lambda line: ~F.array_contains(bad, normal_line(line))), "\n")
    judged = judge_documents(documents, text, host, "__rules", **limits).where("__rules.kept")
    return (judged.withColumn(text, F.when(bad.isNull(), F.col(text)).otherwise(rest))
            .select(*documents.columns))
