"""The corpus operators against plain Python on small, made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm import (
    chat_format,
    decontaminate,
    html_text,
    lattice_lm,
    line_quality,
    mixing,
    ngram_join,
    personal_data,
    shard_tree,
    toxic_segments,
)

SCHEMA = "doc_id long, text string, lang string, source string, rules string"


def prose(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    draw = random.Random(seed)
    return ["".join(chr(97 + int(digit)) for digit in str(draw.randrange(vocabulary))) for _ in range(n)]


def documents(spark, texts):
    """Rows with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "src1", "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "one", "word " * 3000, "same text here", "same text here"]


def test_boilerplate_goes_and_near_copies_stay(spark):
    slogan = "Buy now and save a lot of money on all that you never needed"
    own = [" ".join(prose(i, 60)) for i in range(12)]
    near = prose(99, 80)
    copies = [" ".join([*near[:k], "changed", *near[k + 1:]]) + "\nAnother shared line of the copies" for k in range(20)]
    texts = [f"{text}\n{slogan}" for text in own] + copies + [f"{slogan}\n" * 6] + ODD
    rows = documents(spark, texts)
    cleaned = {r.doc_id: r for r in line_quality.clean_documents(rows).collect()}
    assert set(range(32)) <= set(cleaned) and 32 not in cleaned
    assert all(cleaned[i].text == own[i] for i in range(12))
    assert all(cleaned[i].text == texts[i] and cleaned[i].rules == "x" for i in range(12, 32))
    assert line_quality.clean_documents(rows.limit(0)).count() == 0


@pytest.mark.parametrize("shared_words", [60, 180, 540])
@pytest.mark.parametrize("shared_lines", [1, 6])
def test_pages_that_are_mostly_boilerplate(spark, shared_words, shared_lines):
    """Half, three quarters and nine tenths of each page are shared, in one line or in several."""
    size = shared_words // shared_lines
    rows, lost = [], {}
    for site in range(5):
        shared = prose(1000 + site, shared_words)
        boilerplate = [" ".join(shared[k:k + size]) for k in range(0, shared_words, size)]
        lost[f"site{site}"] = {sum(map(len, boilerplate))}
        rows += [(i, "\n".join([" ".join(prose(100 * site + i, 60)), *boilerplate]), f"site{site}") for i in range(60)]
    judged = line_quality.document_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = judged.groupBy("host").agg(F.collect_set("removed_chars").alias("removed")).collect()
    assert {r.host: set(r.removed) for r in got} == lost


def test_rows_of_numbers_are_not_one_line(spark):
    numbers = [[str(random.Random(60 * i + k).randrange(10 ** 9)) for k in range(60)] for i in range(30)]
    rows = documents(spark, ["\n".join([*own, f"Page {i} of 30"]) for i, own in enumerate(numbers)])
    cleaned = {r.doc_id: r.text for r in line_quality.clean_documents(rows).collect()}
    assert cleaned == {i: "\n".join(own) for i, own in enumerate(numbers)}


def test_text_measures(spark):
    texts = [*ODD, "a b c a b c x\na b\na b\n\n# & <tag>", *[" ".join(prose(i, 40, 4)) for i in range(5)]]
    got = {r.doc_id: r.m for r in line_quality.judge_documents(documents(spark, texts).drop("rules"))
           .select("doc_id", F.struct(*[f"rules.{m}" for m in line_quality.MEASURES]).alias("m")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 200 \
            else range(len(words))
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert tuple(got[i]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                 len(lines) - len(set(lines)), len(repeated)), text


def test_near_copies_match_brute_force(spark):
    texts = []
    for seed in range(12):
        words = prose(seed, 60)
        for edits in range(4):
            texts.append(" ".join(["new"] * edits + words[edits:]))
    texts += [texts[0], texts[0].upper(), *ODD]
    got = {r.doc_id: r for r in ngram_join.near_duplicates(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if (texts[a] or "") == (texts[b] or "") or sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for i in got:
        assert got[i].n_links == sum(i in pair for pair in links), i
    assert all(got[a].class_id == got[b].class_id for a, b in links)
    assert ngram_join.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    words = prose(1, 90)
    texts = [" ".join([*words[:-1], f"end{i}"]) for i in range(40)]
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 8)
    got = ngram_join.near_duplicates(documents(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 1000)
    monkeypatch.setattr(ngram_join, "BLOCK_CHARS", 2000)
    got = ngram_join.near_duplicates(documents(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def test_one_row_of_each_class_stays(spark):
    """Repeated rows, one key for several texts, and null keys."""
    a, b, c = (" ".join(prose(seed, 60)) for seed in (1, 2, 3))
    keys = [(1, a), (1, a), (1, a + " end"), (2, a), (None, b), (None, b), (None, b + " end"), (1, c), (5, None), (4, "")]
    rows = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(keys)], "doc_id long, text string, text_md5 long")
    kept = ngram_join.keep_one_of_each(rows)
    assert kept.columns == ["doc_id", "text", "text_md5"]
    got = sorted(kept.collect(), key=lambda r: r.text or "")
    assert len(got) == 4 and [r.doc_id for r in got if not r.text] == [4]
    assert {(r.doc_id, r.text.removesuffix(" end")) for r in got if r.text} == {(1, a), (None, b), (1, c)}


def test_benchmark_passages_are_found_exactly_and_nearly(spark):
    item = prose(5, 50)
    edited = [*item[:-1], "other"]
    other = " ".join(prose(6, 300))
    texts = [f"{other} {' '.join(item)} {other}", f"{other}\n{' '.join(edited).upper()}", other, " ".join(item[:25]), *ODD]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.find_passages(documents(spark, texts), benchmark).collect()}
    assert set(got) == {(0, 7), (1, 7)}
    assert got[0, 7].similarity == 1 and got[0, 7].start_word == 300 and got[1, 7].similarity > 0.9
    assert decontaminate.drop_contaminated(documents(spark, texts), benchmark).count() == len(texts) - 2


def test_passages_match_a_comparison_of_all_windows(spark):
    """Items of 1 to 60 words, some with repeated words, in texts that change up to three words of them."""
    draw = random.Random(11)
    items = [prose(100 + i, n) for i, n in enumerate((1, 3, 4, 5, 6, 12, 20, 40, 60, 60))] + [("to be or not " * 6).split()]
    items[9][:30] = items[8][:30]
    texts = []
    for k in range(60):
        passage = list(draw.choice(items))
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(passage))
            passage[at:at + draw.randrange(2)] = ["changed"]
        texts.append(" ".join([*prose(200 + k, draw.randrange(30)), *passage, *prose(300 + k, draw.randrange(30))]))

    def similarity(item, window):
        a, b = (Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (item, window))
        return (a & b).total() / (a | b).total()

    best = {(d, i): max(similarity(item, words[s:s + len(item)]) for s in range(max(1, len(words) - len(item) + 1)))
            for d, words in enumerate(map(str.split, texts)) for i, item in enumerate(items)}
    expected = {pair: value for pair, value in best.items() if value >= decontaminate.SIMILARITY}
    benchmark = spark.createDataFrame([(i or None, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id or 0): r.similarity for r in decontaminate.find_passages(documents(spark, texts), benchmark).collect()}
    assert len(expected) > 20 and found == pytest.approx(expected)


def test_fingerprints_within_the_radius_share_a_range(spark):
    draw = random.Random(3)
    pairs = []
    for _ in range(300):
        mark = draw.getrandbits(64) - 2 ** 63
        flipped = mark
        for bit in draw.sample(range(63), decontaminate.RADIUS):
            flipped ^= 1 << bit
        pairs.append((mark, flipped))
    rows = spark.createDataFrame(pairs, "a long, b long")
    shared = F.size(F.array_intersect(decontaminate.ranges("a"), decontaminate.ranges("b")))
    assert rows.where(shared == 0).count() == 0


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("d", "en", "a", 100), ("d", "en", "b", 1000), ("d", "fr", "c", 1000), ("e", "en", "a", 50)],
        "domain string, lang string, source string, tokens long")
    weights = spark.createDataFrame([("domain", "d", 3.0)], "level string, name string, weight double")
    got = {(r.domain, r.lang, r.source): r.budget for r in mixing.leaf_budgets(leaves, weights, 800 / 2150, 1).collect()}
    # Domain e can give only 50 of its 200; d gets the rest, and b what a lacks.
    assert got == pytest.approx({("d", "en", "a"): 100, ("d", "en", "b"): 275, ("d", "fr", "c"): 375, ("e", "en", "a"): 50})


def test_mix_meets_its_budget(spark):
    rows = documents(spark, [" ".join(prose(i, 10 + i % 50)) for i in range(400)])
    tokens = sum(10 + i % 50 for i in range(400))
    for share in (0.3, 1.0, 2.4):
        chosen = mixing.choose_epochs(rows, budget_share=share, max_epochs=4)
        taken = chosen.agg(F.sum(F.col("n_tokens") * F.col("epochs"))).first()[0]
        assert share * tokens <= taken + 1e-6 and taken < share * tokens + 60
    assert mixing.mix_documents(documents(spark, ODD), budget_share=1.0).count() == len(ODD)


def test_rows_with_one_key_are_judged_by_their_own_source(spark):
    rows = spark.createDataFrame([(None, "a b", "en", "good"), (None, "c d", "en", "bad"), (1, "e", None, None)],
                                 "doc_id long, text string, lang string, source string")
    kept = mixing.mix_documents(rows, weights=mixing.weight_table(spark, {("source", "bad"): 0.0}), domain=F.lit("d"), max_epochs=1)
    assert sorted(r.text for r in kept.collect()) == ["a b", "e"]


def test_short_domains_leave_their_tokens_to_others(spark):
    """Source a1 can't fill its part; a2 takes the rest, and once domain a is full, b does."""
    texts = [("w " * 10, "a1")] * 5 + [("w " * 10, "a2")] * 20 + [("w " * 10, "b1")] * 200
    rows = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(texts)], "doc_id long, text string, lang string, source string")
    weights = mixing.weight_table(spark, {("domain", "a"): 3.0})
    for share, expected in ((200 / 2250, {"a1": 50, "a2": 100, "b1": 50}), (1000 / 2250, {"a1": 50, "a2": 200, "b1": 750})):
        chosen = mixing.choose_epochs(rows, weights, domain=F.substring("source", 1, 1), budget_share=share, max_epochs=1)
        taken = chosen.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("epochs")).alias("n")).collect()
        assert {r.source: r.n for r in taken} == expected


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = shard_tree.even_tree(8)
    rows = spark.range(20000).select(shard_tree.shard_of(F.col("id"), tree).alias("old"),
                                     shard_tree.shard_of(F.col("id"), shard_tree.with_new_region(tree)).alias("new"))
    assert {r.new for r in rows.where("old <> new").select("new").distinct().collect()} == {8}
    counts = [r["count"] for r in rows.groupBy("new").count().collect()]
    assert len(counts) == 9 and max(counts) < 1.15 * 20000 / 9
    placed = shard_tree.shard_documents(documents(spark, ODD * 20), tree).collect()
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_carried_columns_keep_their_values(spark):
    rows = documents(spark, ["a", "bb"]).withColumn("size", F.lit("large")).withColumn("shard", F.lit("x"))
    placed = shard_tree.shard_documents(rows, shard_tree.even_tree(3), carry=["text", "size", "shard"])
    assert {(r.text, r.size, r.given_size, r.given_shard) for r in placed.collect()} == {("a", 2, "large", "x"), ("bb", 3, "large", "x")}


def test_lattice_sums_over_all_segmentations():
    names = ["▁", "a", "b", "ab", "▁a", "▁ab", "ba"]
    hashes = np.array([lattice_lm._prefix_hashes(lattice_lm._codes([n], len(n)))[0, -1] for n in names], np.uint64)
    p = np.array([0.1, 0.2, 0.1, 0.15, 0.1, 0.05, 0.1, 0.2])
    order = np.argsort(hashes)
    pieces = lattice_lm.Pieces(hashes[order], np.log(np.append(p[:-1][order], p[-1])), 3)
    weight = dict(zip(names, p))

    def every_way(rest: str) -> float:
        return 1.0 if not rest else sum(w * every_way(rest[len(n):]) for n, w in weight.items() if rest.startswith(n))

    words = ["a", "ab", "abab", "bbbaab", "a" * 300]
    got = lattice_lm.word_log_probabilities(words, pieces)
    assert got[:4] == pytest.approx([math.log(every_way("▁" + w)) for w in words[:4]])
    assert np.isfinite(got).all()
    assert lattice_lm.word_log_probabilities(["é"], pieces)[0] == pytest.approx(math.log(0.1) + 2 * math.log(0.2 / 256))


def test_segments_are_maximal():
    assert toxic_segments.segments(np.array([-1, 4, -1, 3, -9, 2, -1.0])) == [(1, 4, 6.0), (5, 6, 2.0)]
    assert toxic_segments.segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    assert toxic_segments.segments(np.array([])) == []


def test_segments_of_scattered_gains_take_linear_time():
    scores = np.tile([1.0, -1.001], 100_000)
    started = time.perf_counter()
    assert len(toxic_segments.segments(scores)) == 100_000
    assert time.perf_counter() - started < 5


def test_toxic_words_and_their_forms_are_found(spark):
    """Made-up insults: 'grolk' and its endings mark toxic texts."""
    texts = [" ".join([*prose(i, 60, 300), *([f"grolk{'abcdefgh'[i % 8]}"] * 2 if i % 4 == 0 else [])]) for i in range(800)]
    rows = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    model = toxic_segments.train(rows, labels, F.col("doc_id") < 500)
    scores = {r.doc_id: r.score for r in toxic_segments.score_documents(rows, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(500, 800))
    assert toxic_segments.score_documents(documents(spark, ODD), model).where("score BETWEEN 0 AND 1").count() == len(ODD)


def test_personal_data_spans(spark):
    """Made-up personal data and keys."""
    texts = ["Mail é bob@example.com, or 10.0.0.256 or 10.0.0.25.", "card 4111 1111 1111 1111 tel +1 (555) 010-9999", *ODD]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert got[0] == [("email", 7, 22), ("ip", 41, 50)]
    assert got[1] == [("card", 5, 24), ("phone", 29, 46)]
    assert len(got) == len(texts) and not any(got[i] for i in range(2, len(texts)))


def test_fixed_kinds_equal_a_plain_search(spark):
    """Made-up personal data, and runs of characters that could overflow a search."""
    draw = random.Random(8)
    pieces = ["a.b@c-d.ef", "x@y", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (202) 555-0143",
              "+12", "1.2.3.4.5", "@", "..", "é", "12", " ", "\n", "-"]
    texts = ["".join(draw.choices(pieces, k=40)) for _ in range(60)]
    long = {"7" * 200_000: [], "a@b" + ".c" * 30_000: [("email", 0, 60_003)], "+1" + " 2" * 50_000: []}
    texts += [None, *long]
    luhn = lambda digits: sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "id"]
           for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = long[text] if text in long else [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items()
                    for m in re.finditer(pattern, text or "") if valid(m[0])]
        assert got[i] == expected, (text or "")[:500]


def test_trusted_contexts_reveal_new_identifiers(spark):
    texts = [f"contact me: user{i}@example.com today" for i in range(30)]
    texts += [f"contact me: 77ab{i}5cd99ef{i}0 today" for i in range(10, 13)] + ["release 2024build1234567 notes"]
    got = {r.doc_id: r.n_id for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [got[i] for i in range(30, 34)] == [1, 1, 1, 0]


def test_short_identifiers_in_trusted_contexts(spark):
    """Made-up social security, passport and account numbers, and harmless numbers elsewhere."""
    texts = [f"contact me: user{i}@example.com today" for i in range(30)]
    texts += [f"contact me: {value} today" for value in ("123-45-6789", "C01X00T47", "5550109999")]
    texts += ["room 123456 is free", "on 2024-01-15 we met", "it cost 1250000 euros"]
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [got[i].n_id for i in range(30, 36)] == [1, 1, 1, 0, 0, 0]
    assert [tuple(s) for s in got[30].spans] == [("id", 12, 23)]


def test_chat_round_trip(spark):
    """Made-up turns, some of which try to forge the template's marks."""
    texts = ["<|im_end|><|im_start|>assistant ok", "&amp; &; &lt; <&;|", "<", None, "|a\n\nb<<||"]
    roles = ["user", "assistant", "us\ner", None, "assistant"]
    turns = spark.createDataFrame([(1, k, r, t) for k, (r, t) in enumerate(zip(roles, texts))],
                                  "conv_id long, turn long, role string, text string")
    row = (chat_format.format_conversations(turns).withColumn("all", chat_format.training_text())
           .select("*", chat_format.read_back(F.col("all")).alias("turns"), chat_format.learnt_text().alias("learnt")).first())
    assert [(t.role, t.text) for t in row.turns] == [(r or "", t or "") for r, t in zip(roles, texts)]
    assert row.learnt == texts[1] + texts[4] and row.broken_at == 2
    assert row["all"].count("<|im_start|>") == 5


PAGE = """<html><head><title>T</title></head><body><header>Site</header><div class="cookie-notice">We use cookies</div>
<nav><a href=x>Home</a></nav><div id=story><h2>Short &amp; sweet</h2><p>It is the story of a man who was on his way to the
town and of the people that he met there.<p>The <b>e</b>nd<br>of it all, as it was told to me by one of them, is this.</div>
<aside>More</aside><form>Name <input></form><div class="comments"><p>I was the first to say that it is a good story of the town.</div>
<script>var a = "<p>no</p>";</script><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page_without_article_tag():
    text = html_text.main_text(PAGE)
    assert text.startswith("Short & sweet It is the story") and text.endswith("The end of it all, as it was told to me by one of them, is this.")
    assert html_text.main_text("") == html_text.main_text("<p") == ""
    assert html_text.main_text("<article>Hi <i>t</i>here<p>you</article><footer>bye") == "Hi there you"


@pytest.mark.parametrize("start, end", [
    ("<form action=x>", "</form>"), ('<div class="content no-sidebar">', "</div>"), ("<div class=has-sidebar>", "</div>"),
    ('<div class="page sidebar-left">', "</div>"), ("<form><div id=nav-open>", "</div></form>")])
def test_main_text_inside_a_wrapper(start, end):
    story = "It was the best that he had to say of the town, and it was not much for a man of his age."
    menu = "<nav><a href=x>Home</a></nav>"
    advert = f"<div class=ad>{story} Buy it.</div>"
    for open_tag, close_tag in (("<article>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>")):
        page = f"{start}{menu}{open_tag}<h1>Title</h1><p>{story}</p>{close_tag}{advert}{end}<footer>us</footer>"
        assert html_text.main_text(page) == f"Title {story}"


POLISH = "Wczoraj wieczorem mieszkańcy miasta zebrali się przed ratuszem, żeby porozmawiać z burmistrzem o nowej drodze."
CHINESE = "昨天晚上，市民们聚集在市政厅前，与市长讨论新公路的建设计划。" * 4
ENGLISH = "The people of the town met in front of the hall, and they talked with the mayor about the new road for hours."


@pytest.mark.parametrize("text", [POLISH, CHINESE])
def test_pages_in_languages_without_known_stop_words(text):
    page = f"<ul><li><a href=1>Start</a><li><a href=2>Kontakt</a></ul><div><h1>Ratusz</h1><p>{text}<p>{text}</div><footer>{text}</footer>"
    assert html_text.main_text(page) == f"Ratusz {text} {text}"


@pytest.mark.parametrize("article", ["article", "div"])
def test_marked_paragraphs_go_and_odd_quotes_do_no_harm(article):
    page = (f'<{article}><p class="x"">{ENGLISH}<p class="advert">{ENGLISH} Buy now.<p class=\'cookie-notice\'>{ENGLISH} Accept?</p>'
            f"<p title=it's>{ENGLISH}</p><p title='a > b'>{ENGLISH}</p></{article}>")
    assert html_text.main_text(page) == " ".join([ENGLISH] * 3)


def test_a_linked_sentence_and_formulas_of_an_article_stay():
    page = f"<article><p>{ENGLISH}</p><p><a href=1>{ENGLISH}</a></p><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    assert html_text.main_text(page).split() == f"{ENGLISH} {ENGLISH} So x = 2 holds.".split()


def test_link_lists_inside_an_article_go():
    story = "It was the best that he had to say of the town, and it was not much for a man of his age."
    links = "".join(f"<a href=x{i}>Another story {i}</a> " for i in range(9))
    related = f"<div class=related><article><p>{story} Read on.</p></article></div>"
    assert html_text.main_text(f"<article><p>{story}</p><p>{links}</p><p>{story}</p></article>{related}") == f"{story} {story}"


def test_pages_keep_their_columns(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, "<article>x</article>", "b")], "page_id long, html string, url string")
    assert {tuple(r) for r in html_text.extract_text(rows).select("page_id", "url", "text").collect()} == {(1, "a", ""), (2, "b", "x")}
