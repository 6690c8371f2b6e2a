"""Personal data: fixed patterns, and identifiers that their contexts give away.

Mail addresses, IP addresses, card and phone numbers are found by their form and
serve as seeds.  Every other token that mixes in enough digits is a candidate.
Seeds and candidates are linked to the patterns they occur in: the word before,
the word after, and their own make-up (kinds of characters and length).  A
pattern is as trustworthy as the values seen in it, a value as the patterns it
stands in.  Scores pass along this graph for a few rounds, so that a trusted
pattern reveals new values and these reveal further patterns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.text import whole
from starcast.session import materialize

# The look-behinds keep a search from starting anew at each character of a long
# run; \G allows a match right after the last one.  Possessive groups (++) take
# a run of any length without filling the stack.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Runs with at least three digits: candidates.
    "id": r"(?<![A-Za-z0-9_/+-])[A-Za-z_/+-]*+[0-9][A-Za-z_/+-]*+[0-9][A-Za-z_/+-]*+[0-9][A-Za-z0-9_/+-]*+",
}
KINDS = list(PATTERNS)
BASE = KINDS[:4]
LEAST_ID_LENGTH = 6   # shorter runs are years, prices and the like
ROUNDS = 4
ACCEPT = 0.8          # score from which a candidate counts as personal data
UNKNOWN_WEIGHT = 0.2  # of a value that nothing speaks for yet, against a pattern
CONTEXT = 40          # characters looked at on either side


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    ip = F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    return (F.when(kind == "ip", ip)
            .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15))
            .when(kind == "id", F.length(match) >= LEAST_ID_LENGTH).otherwise(True))


def _matches(texts: DataFrame) -> DataFrame:
    """(text_md5, kind, match, start, end, before, after) of all matches, in code points."""
    found = reduce(DataFrame.union, [
        texts.where(F.col("body").rlike(pattern)).select("text_md5", F.lit(kind).alias("kind"), F.posexplode(F.arrays_zip(
            F.regexp_extract_all("body", F.lit(pattern), F.lit(0)).alias("match"),
            F.split("body", pattern, -1).alias("gap"))).alias("n", "found"))
        for kind, pattern in PATTERNS.items()])
    # Gaps lie before, between and after the matches; the last has no match.
    so_far = Window.partitionBy("text_md5", "kind").orderBy("n")
    length = F.coalesce(F.length("match"), F.lit(0))
    return (found.select("text_md5", "kind", "n", "found.match", F.length("found.gap").alias("gap"),
                         F.right("found.gap", F.lit(CONTEXT)).alias("before"), F.left("found.gap", F.lit(CONTEXT)).alias("ahead"))
            .withColumn("end", F.sum(F.col("gap") + length).over(so_far))
            .withColumn("after", F.lead("ahead").over(so_far))
            .where("match IS NOT NULL")
            .select("text_md5", "kind", "match", (F.col("end") - length).alias("start"), "end", "before", "after"))


def _apart(matches: DataFrame) -> DataFrame:
    """Drops candidates that overlap one of the fixed kinds."""
    by_place = Window.partitionBy("text_md5").orderBy("start", "end")
    base = F.col("kind") != "id"
    last_end = F.max(F.when(base, F.col("end"))).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(base, F.col("start"))).over(by_place.rowsBetween(1, Window.unboundedFollowing))
    return (matches.withColumn("__free", base | ((F.coalesce(last_end, F.lit(0)) <= F.col("start"))
                                                 & (F.coalesce(next_start, F.col("end")) >= F.col("end"))))
            .where("__free").drop("__free"))


def _patterns() -> Column:
    """The patterns of a match: neighbouring words and make-up."""
    before = F.lower(F.regexp_extract("before", r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)$", 1))
    after = F.lower(F.regexp_extract("after", r"^([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)", 1))
    has = lambda pattern, mark: F.when(F.col("match").rlike(pattern), mark).otherwise("")
    form = F.concat(has("[A-Z]", "A"), has("[a-z]", "a"), has("[^A-Za-z0-9]", "-"), F.length("match").cast("string"))
    return F.array(F.concat(F.lit("before "), before), F.concat(F.lit("after "), after), F.concat(F.lit("form "), form))


def trusted_values(matches: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(value) of the candidates among `matches` whose patterns vouch for them."""
    edges = materialize(matches.select(F.col("match").alias("value"), (F.col("kind") != "id").alias("seed"),
                                       F.explode(_patterns()).alias("pattern")).distinct(), "pattern-values")
    scores = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for _ in range(rounds):
        scores = materialize(scores, "value-scores")
        held = edges.join(scores, "value")
        sums = held.groupBy("pattern").agg(F.sum("score").alias("known"), F.count("*").alias("n"))
        # A value doesn't vouch for itself: its own score is taken out again.
        known, others = F.col("known") - F.col("score"), F.col("n") - 1
        trust = known / (known + UNKNOWN_WEIGHT * (others - known) + 1)
        # Independent patterns: the chance that not all of them are wrong.
        scores = (held.join(sums, "pattern").groupBy("value").agg(
            F.max(F.col("seed").cast("double")).alias("seed"), F.sum(F.log(1 - trust)).alias("doubt"))
            .select("value", F.greatest("seed", 1 - F.exp("doubt")).alias("score")))
    return (scores.where(F.col("score") >= ACCEPT)
            .join(edges.where("NOT seed").select("value").distinct(), "value").select("value"))


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans, n_<kind>...) of every document.

    spans is an array of (kind, start, end) in the order of KINDS, then start;
    offsets are code points, ends exclusive.  Candidates with the kind 'id' are
    among them if trusted.  Null and empty texts have none.
    """
    texts = documents.select(F.col(key).alias("key"), whole(text).alias("body")).withColumn("text_md5", F.md5("body"))
    held = materialize(texts.where(F.col("body").rlike("[0-9@]")).select("text_md5", "body")
                       .groupBy("text_md5").agg(F.first("body").alias("body")), "texts-with-digits")
    matches = materialize(_apart(_matches(held).where(_valid(F.col("kind"), F.col("match")))), "identifiers")
    trusted = materialize(trusted_values(matches), "trusted-values")
    kept = (matches.where("kind <> 'id'").select("text_md5", "kind", "start", "end").union(
        matches.where("kind = 'id'").join(trusted, F.col("match") == F.col("value"), "left_semi")
        .select("text_md5", "kind", "start", "end")))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = materialize(
        kept.groupBy("text_md5").agg(F.sort_array(F.collect_list(F.struct(order.alias("n"), "start", "end", "kind"))).alias("spans"))
        .select("text_md5", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                                    s["end"].alias("end"))).alias("spans")), "spans")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    none = F.array().cast(spans.schema["spans"].dataType)
    return (texts.select("key", "text_md5").join(spans, "text_md5", "left")
            .select(F.col("key").alias(key), F.coalesce("spans", none).alias("spans"))
            .select(key, "spans", *map(count, KINDS)))
