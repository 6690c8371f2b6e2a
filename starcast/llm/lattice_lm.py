"""Language-model scores from a subword lattice.

A word's probability sums over every way to cut it into pieces of an existing
vocabulary, by a forward recursion in log space.  The vocabulary's own scores
are the start; expectation-maximisation over the training words then fits them
to the corpus.  A word seen in training is one more arc over its whole length,
with its discounted share of the training words; the rest goes to the lattice,
a tenth of it to words of the other groups:

    P(word | group) = max(c - D, 0) / W + D * types / W * rest(word)

Groups are parts of the training corpus, such as languages.  A text's own group
is not looked at: its probability sums over all groups as over segmentations.

The corpus is dealt into blocks of about BLOCK_BYTES.  What travels between the
counts and the texts is one row per block and distinct word, so that even the
most common word has no more rows than there are blocks.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.text import whole
from starcast.session import materialize

BLOCK_BYTES = 64_000_000
EM_ROUNDS = 2
START = "▁"       # marks the start of a word in the vocabulary
PRIME = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Vocabulary pieces by the order of their hashes, with log probabilities.

    The last log probability is that of one byte of a character without a piece.
    """
    hashes: np.ndarray
    log_p: np.ndarray
    longest: int


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix, from which those of all substrings follow."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for j in range(codes.shape[1]):
        out[:, j + 1] = out[:, j] * PRIME + codes[:, j] + np.uint64(1)
    return out


def read_pieces(path: str) -> Pieces:
    """Pieces of a sentencepiece model, weighted by rank (p ~ 1 / rank).

    Rank-based scores, as of merged vocabularies, are no log probabilities but
    give the order in which pieces matter.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    pieces = sorted(scores, key=lambda piece: -scores[piece])
    hashes = np.array([_prefix_hashes(_codes([piece], len(piece)))[0, -1] for piece in pieces], np.uint64)
    order = np.argsort(hashes)
    p = np.append((1 / np.arange(2, len(pieces) + 2))[order], 1e-3)
    return Pieces(hashes[order], np.log(p / p.sum()), max(map(len, pieces)))


def _same_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """(positions, words with their start mark) in groups of one length."""
    by_length = defaultdict(list)
    for at, word in enumerate(words):
        by_length[len(word)].append(at)
    for length, places in by_length.items():
        step = max(1, 200_000 // (length + 1))
        for k in range(0, len(places), step):
            at = np.array(places[k:k + step])
            yield at, [START + words[i] for i in at]


def _arcs(words: list[str], pieces: Pieces) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each piece length: which piece starts at each place, and its log probability."""
    length = len(words[0])
    codes = _codes(words, length)
    hashes, ids, log_p, power = _prefix_hashes(codes), [], [], np.uint64(1)
    n = len(pieces.hashes)
    for size in range(1, min(length, pieces.longest) + 1):
        power = power * PRIME
        part = hashes[:, size:] - hashes[:, :-size] * power
        found = np.minimum(np.searchsorted(pieces.hashes, part), n - 1)
        known = pieces.hashes[found] == part
        weight = np.where(known, pieces.log_p[found], -np.inf)
        if size == 1:  # a character without a piece is written byte by byte
            n_bytes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
            weight = np.where(known, weight, n_bytes * (pieces.log_p[n] - math.log(256)))
        ids.append(np.where(known, found, n))
        log_p.append(weight)
    return ids, log_p


def _sum_logs(terms: list[np.ndarray]) -> np.ndarray:
    stack = np.stack(terms)
    top = stack.max(axis=0)
    return top + np.log(np.exp(stack - top).sum(axis=0))


def _forward(log_p: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Log probability of all ways to reach each place of the words."""
    reach = [np.zeros(len(log_p[0]))]
    for end in range(1, length + 1):
        reach.append(_sum_logs([reach[end - size] + log_p[size - 1][:, end - size]
                                for size in range(1, min(end, len(log_p)) + 1)]))
    return reach


def word_log_probabilities(words: list[str], pieces: Pieces) -> np.ndarray:
    """Natural log of each word's probability over all its segmentations."""
    out = np.zeros(len(words))
    for at, marked in _same_length(words):
        out[at] = _forward(_arcs(marked, pieces)[1], len(marked[0]))[-1]
    return out


def _expected_uses(words: list[str], pieces: Pieces) -> np.ndarray:
    """How often each piece is used in the words, over all segmentations."""
    uses = np.zeros(len(pieces.hashes) + 1)
    for _, marked in _same_length(words):
        ids, log_p = _arcs(marked, pieces)
        length = len(marked[0])
        reach = _forward(log_p, length)
        leave = [np.zeros(len(marked))]  # from the end backwards
        for start in range(length - 1, -1, -1):
            leave.insert(0, _sum_logs([log_p[size - 1][:, start] + leave[size - 1]
                                       for size in range(1, min(length - start, len(log_p)) + 1)]))
        for size, (which, value) in enumerate(zip(ids, log_p), 1):
            for start in range(length - size + 1):
                share = np.exp(reach[start] + value[:, start] + leave[start + size] - reach[length])
                uses += np.bincount(which[:, start], share, len(uses))
    return uses


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = EM_ROUNDS) -> Pieces:
    """Pieces refitted to the distinct `words`; only one number per piece reaches the driver.

    Every word counts once, however common it is, because the lattice stands in
    for words that were seen rarely or never.
    """
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], now: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(now.hashes) + 1)
            for batch in batches:
                uses += _expected_uses(batch.column("word").to_pylist(), now)
            at = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(uses[at])], ["piece", "uses"])

        uses = np.full(len(pieces.log_p), 0.01)
        for row in words.mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(
                F.sum("uses").alias("uses")).collect():
            uses[row.piece] += row.uses
        pieces = pieces._replace(log_p=np.log(uses / uses.sum()))
    return pieces


def split_lower(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def _count_words(table: pa.Table, groups: int) -> pa.Table:
    """Counts of each word of a block by group; a text of group -1 only names its words."""
    counts = defaultdict(Counter)
    for text, group in zip(table.column("text"), table.column("group").to_pylist()):
        counts[group].update(split_lower(text.as_py()))
    words = list(set().union(*counts.values()))
    return pa.table([pa.array([table.column("block")[0].as_py()] * len(words), pa.int64()),
                     pa.array(words, pa.binary()).cast(pa.string()),
                     *[pa.array([counts[g][word] for word in words], pa.int64()) for g in range(groups)]],
                    ["block", "word", *[f"c{g}" for g in range(groups)]])


def score_documents(documents: DataFrame, learn: Column, vocabulary: str, key: str = "doc_id",
                    text: str = "text", group: str = "lang") -> DataFrame:
    """Log10 probabilities of every text under a word model and under the lattice model.

    Both are learnt from the rows where `learn` holds.  Columns: the key, learn,
    n_tokens (words and one end per text), n_known (those seen in training),
    train_tokens, base_score (add-0.1 word unigrams) and score.  Values of
    `group` with at least 1% of the training rows, so at most 100, are groups;
    all others share one more.  Null texts count as empty.  Without training
    rows the vocabulary alone gives the score.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"),
                            whole(text).alias("text"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("name"))
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    ends = rows.where("learn").count()
    large = [row.name for row in rows.where("learn").groupBy("name").count()
             .where(F.col("count") * 100 >= ends).orderBy("name").collect()]
    groups = len(large) + 1
    place = F.coalesce(F.array_position(F.array(*map(F.lit, large)).cast("array<string>"), F.col("name")), F.lit(0))
    texts = rows.select("key", "learn", "text", F.when(F.col("learn"), place).otherwise(-1).cast("int").alias("group"),
                        F.pmod(F.xxhash64("key", "text"), F.lit(blocks)).alias("block"))
    texts_of = {row.group: row["count"] for row in texts.where("learn").groupBy("group").count().collect()}

    counts = [f"c{g}" for g in range(groups)]
    seen = materialize(texts.select("block", "group", "text").groupBy("block").applyInArrow(
        lambda table: _count_words(table, groups),
        "block long, word string, " + ", ".join(f"{c} long" for c in counts)), "block-words")
    words = materialize(seen.groupBy("word").agg(*[F.sum(c).alias(c) for c in counts])
                        .withColumn("c", sum(map(F.col, counts), F.lit(0))), "word-counts")
    pieces = fit_pieces(words.where("c > 0").select("word"), read_pieces(vocabulary))
    sums = words.agg(*[f(c) for c in ("c", *counts) for f in (
        F.sum, lambda c: F.count_if(F.col(c) > 0), lambda c: F.count_if(F.col(c) == 1),
        lambda c: F.count_if(F.col(c) == 2))]).first()
    sums = np.array([x or 0 for x in sums], float).reshape(-1, 4)
    total, types = int(sums[0, 0]), int(sums[0, 1])
    tokens = total + ends
    scale = math.log10(tokens + 0.1 * (types + (ends > 0) + 1))

    def arc_weights(c: np.ndarray, of: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Log probability of words with counts `c` in a group with sums `of`; `rest` is in logs."""
        size, distinct, once, twice = of
        if not size:
            return rest
        discount = once / (once + 2 * twice) if once and twice else 0.5
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(np.maximum(c - discount, 0) / size), rest + math.log(discount * distinct / size))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c = batch.column("c").to_numpy()
            lattice = word_log_probabilities(batch.column("word").to_pylist(), pieces)
            rest = np.logaddexp(lattice + math.log(0.9), arc_weights(c, sums[0], lattice) + math.log(0.1))
            models = [arc_weights(batch.column(f"c{g}").to_numpy(), sums[g + 1], rest) for g in range(groups)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("c"), *[pa.array(m, pa.float32()) for m in models]],
                ["word", "c", *[f"m{g}" for g in range(groups)]])

    weighed = materialize(words.mapInArrow(
        weigh, "word string, c long, " + ", ".join(f"m{g} float" for g in range(groups))), "word-weights")
    end_base = math.log10(ends + 0.1) - scale
    # Each group's share of texts, and the chance that one of its texts ends after a word.
    prior = np.log([(texts_of.get(g, 0) + 0.1) / (ends + 0.1 * groups) for g in range(groups)])
    end = np.array([(texts_of.get(g, 0) + 1) / (sums[g + 1, 0] + texts_of.get(g, 0) + 2) for g in range(groups)])

    def add_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        place = {word: i for i, word in enumerate(words.column("word").cast(pa.binary()).to_pylist())}
        c = words.column("c").to_numpy()
        known, base = c > 0, np.log10(c + 0.1) - scale
        models = np.stack([words.column(f"m{g}").to_numpy() for g in range(groups)], axis=1)
        out = []
        for body in texts.column("text"):
            found = split_lower(body.as_py())
            at = np.fromiter(map(place.__getitem__, found), np.int64, len(found))
            each = prior + models[at].sum(axis=0, dtype=float) + len(at) * np.log(1 - end) + np.log(end)
            out.append((len(at) + 1, int(known[at].sum()) + (ends > 0), tokens, float(base[at].sum()) + end_base,
                        float(np.logaddexp.reduce(each)) / math.log(10)))
        return pa.table([texts.column("key"), texts.column("learn"), *[pa.array(c) for c in zip(*out)]],
                        ["key", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    shares = seen.select("block", "word").join(weighed, "word")
    kind = texts.schema["key"].dataType.simpleString()
    return (texts.select("block", "key", "learn", "text").groupBy("block").cogroup(shares.groupBy("block")).applyInArrow(
        add_up, f"key {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
        .withColumnRenamed("key", key))
