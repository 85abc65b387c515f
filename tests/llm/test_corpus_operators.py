"""Corpus operators against plain readings of the same rules, on small odd rows."""

import math
import zlib
from collections import Counter

import numpy as np
import plain
import pytest
from plain import prose
from pyspark.sql import functions as F

import corpus_pipeline
from tickflow.llm import chat, language, neardup, packing, pii, quality, secrets, sharding


def spans(found):
    return [(x["kind"], x["start"], x["end"]) for x in found]


def test_quality_limits_follow_the_group(spark):
    """A share of symbols that is usual in one source is an outlier in another."""
    code = [(i, " ".join(f"{w} <" for w in prose(i, 80).split()), "en", "code") for i in range(60)]
    news = [(100 + i, prose(i, 160), "en", "news") for i in range(60)]
    odd = [(999, code[0][1], "en", "news")]
    table = spark.createDataFrame(code + news + odd, "doc_id bigint, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality.judge_quality(table).where("kept").collect()}
    assert kept == {r[0] for r in code + news}


@pytest.mark.parametrize("value", sorted(quality.TOLERANCE))
def test_quality_limits_move_with_the_spread(spark, value):
    """Made-up counts of two sources with the same middle; the values of one lie three times as far apart."""
    rows = []
    for source, step in (("narrow", 1), ("broad", 3)):
        for i in range(-20, 21):
            x = i * step
            words = round(2 ** (10 + x / 20)) if value == "doublings" else 1000
            chars = 5000 + 20 * x if value == "word_length" else 5 * words
            counts = {"symbol_share": 800 + 10 * x, "dup_lines_per_word": 100 + x, "repeat_share": 200 + 3 * x}
            own = [counts[k] if value == k else 0 for k in ("symbol_share", "dup_lines_per_word", "repeat_share")]
            rows.append(("en", source, words, chars, *own))
    names = ", ".join(f"{c} bigint" for c in quality.COUNTS)
    table = spark.createDataFrame(rows, f"lang string, source string, {names}")
    limits = {r["g_source"]: r["limits"][value] for r in quality.fit_limits(table, F.struct(*quality.COUNTS)).collect()}
    spread = {k: x["distance"] - quality.TOLERANCE[value] for k, x in limits.items()}
    assert limits["narrow"]["mid"] == pytest.approx(limits["broad"]["mid"], rel=0.02)
    assert spread["broad"] > 2 * spread["narrow"] > 0


def test_quality_limits_withstand_junk(spark):
    """Made-up sources of which 15 % and 30 % are texts full of symbols."""
    rows = []
    for source, junk in (("some", 15), ("much", 30)):
        texts = [prose(i, 80) if i >= junk else " ".join(f"{w} <|>" for w in prose(i, 80).split()) for i in range(100)]
        rows += [(i >= junk, text, "en", source) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "good boolean, text string, lang string, source string")
    assert quality.judge_quality(table).where("kept != good").count() == 0


def test_checksum_of_tokens(spark):
    """Made-up tokens: one with the right checksum, one with a wrong digit."""
    digits, value, body = "", zlib.crc32(b"a1B2" * 7 + b"xy"), "a1B2" * 7 + "xy"
    for _ in range(6):
        value, d = divmod(value, 62)
        digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"[d] + digits
    right, wrong = f"ghp_{body}{digits}", f"ghp_{'z' + body[1:]}{digits}"
    table = spark.createDataFrame([(f"é {right} and {wrong}",)], "text string")
    assert spans(secrets.scan_secrets(table).first()["secrets"]) == [("checked", 2, 2 + len(right))]


def test_model_finds_numbers_without_country_code(spark):
    """Invented numbers in forms that the model wasn't trained on; versions, dates and keys are left alone."""
    good = "please phone (617) 555-0188 before noon"
    rows = [(good,), ("see version 3.1. of 2021-04-05 or password=135299847ac0e0f0dc",)]
    table = spark.createDataFrame(rows, "text string")
    found = {r["text"]: spans(r["personal"]["added"]) for r in pii.find_personal_data(table).collect()}
    assert [good[s:e] for _, s, e in found[good]] == ["(617) 555-0188"]
    assert found[rows[1][0]] == []


def test_model_finds_spelled_out_addresses(spark):
    """Invented addresses in words that the model wasn't trained on, and sentences that hold the same words."""
    names, hosts = ["zoe", "m.kant", "ivan42", "li-na"], ["north", "lake", "post-box", "quick7"]
    forms = ["{0} at {1} dot example dot com", "{0} (at) {1} (dot) org", "{0} [at] {1} [dot] example [dot] net", "{0} AT {1} DOT com"]
    cues = ["please mail {} soon", "you can ask {} about it", "{}", "Send bills to {}, not to me"]
    good = [(cue.format(form.format(n, h)), form.format(n, h)) for form in forms for n, h in zip(names, hosts, strict=True) for cue in cues]
    bad = ["he stared at the blue dot for hours", "be there at nine on the dot", "a dot matrix printer at work", "look at this dot. It moves",
           "we stood at one dot and ran to the other dot at once", "dot", "at dot", "the dot com crash at that time"]
    table = spark.createDataFrame([*good, *[(x, None) for x in bad]], "text string, address string")
    rows = [(r["text"], r["address"], spans(r["personal"]["added"])) for r in pii.find_personal_data(table).collect()]
    right = sum(address is not None and address in [text[s:e] for _, s, e in found] for text, address, found in rows)
    proposed = sum(len(found) for _, _, found in rows)
    assert right >= 0.9 * len(good) and right >= 0.95 * proposed


def test_random_field_learns_its_table():
    model = pii.RandomField(pii.labelled_runs())
    assert all(list(model.decode([run])[0]) == labels for run, labels in pii.labelled_runs())


def test_links_hidden_in_a_large_group(spark):
    """Thousands of variants of a made-up text, and texts that are near-duplicates of just one variant each."""

    def changed(words, *places):
        return [f"new{places[0]}x{i}" if i in places[1:] else w for i, w in enumerate(words)]

    base = prose(3, 304, words=5000).split()
    variants = [changed(base, i, 5 + i % 50) for i in range(3000)]
    linked = [
        changed(variants[49 * i], 10_000 + i, *[100 + 2 * i + k for k in (0, 4, 8, 12, 16, 19)]) for i in range(60)
    ]
    texts = [(i, " ".join(x)) for i, x in enumerate([base, *variants, *linked])]
    found = neardup.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert [r["doc_id"] for r in found if r["component_id"] != 0] == []


def test_boilerplate_is_not_compared(spark):
    """Made-up texts that share 62 % of their shingles: all have common buckets, but only two can be near-duplicates."""
    shared = prose(1, 200, words=5000)
    texts = [(i, f"{shared} {prose(i + 10, 64, words=9000)}", i) for i in range(300)]
    texts += [(300, texts[7][1].replace(" ", " and ", 1), 300)]
    table = spark.createDataFrame(texts, "id bigint, text string, part bigint")
    assert {r["id"] for r in neardup.still_possible(table, 85).collect()} == {7, 300}
    found = neardup.near_duplicates(table.withColumnRenamed("id", "doc_id")).where("not kept").collect()
    assert [(r["doc_id"], r["component_id"]) for r in found] == [(300, 7)]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_share_a_rare_shingle(percent):
    """Whatever the counters say, the rarest shingles of two texts meet if the texts are near-duplicates."""
    counts = np.random.default_rng(1).integers(0, 9, 1 << neardup.COUNTER_BITS)
    base = prose(2, 104).split()
    for changed in range(25):
        other = [*base[:50], *prose(changed + 5, changed, words=9000).split(), *base[50 + changed :]]
        one, two = (plain.shingles(" ".join(x)) for x in (base, other))
        if 100 * len(one & two) >= percent * len(one | two):
            first, second = neardup.rarest_shingles(counts, percent)([" ".join(x).encode() for x in (base, other)])
            assert set(first.tolist()) & set(second.tolist())


@pytest.fixture(scope="module")
def distant_pairs(spark):
    """Made-up pairs that share 80.2 % of their shingles, but whose sketches agree in only 41 or 42 of 64 places."""
    texts = []
    for seed in (63, 143, 470):
        words = prose(seed, 1004, words=5000).split()
        other = [*words[:300], *prose(seed + 9000, 106, words=7000).split(), *words[406:]]
        texts += [(seed, " ".join(words)), (seed + 1000, " ".join(other))]
    return spark.createDataFrame(texts, "doc_id bigint, text string")


def test_near_duplicates_with_distant_sketches(distant_pairs):
    kept = neardup.drop_near_duplicates(distant_pairs, percent=80).collect()
    assert {r["doc_id"] for r in kept} == {63, 143, 470}


def test_pipeline_drops_documents_that_share_four_fifths(spark, distant_pairs):
    kept = corpus_pipeline.near_dedup(spark, distant_pairs, "").collect()
    assert {r["doc_id"] for r in kept} == {63, 143, 470}


def test_long_chain_of_links(spark):
    """Each link only joins neighbours; all must get the smallest id."""
    order = [(i * 37) % 101 for i in range(101)]
    links = [(min(a, b), max(a, b)) for a, b in zip(order, order[1:], strict=False)]
    parts = neardup.connect(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {(r["id"], r["part"]) for r in parts.collect()} == {(i, 0) for i in range(101)}


def test_best_fit_takes_the_tightest_compatible_sequence():
    packer = packing.Packer(100, 1)
    assert [packer.add(*x)[0] for x in [(70, "a", 1), (60, "b", 2), (50, "c", 3)]] == [0, 1, 2]
    assert packer.add(25, "d", 4)[0] == 0  # room 30 is tighter than 40 and 50
    assert packer.add(30, "b", 5)[0] == 2  # room 40 is tighter, but that sequence has source b
    assert packer.add(30, "e", 2)[0] == 3  # sequence 1 would fit but holds a copy


def test_shards_are_near_equal(spark, tmp_path):
    """Made-up documents of very different sizes."""
    rows = [(i, "x" * (i * 7919 % 2000)) for i in range(20_000)]
    slotted = sharding.with_slots(spark.createDataFrame(rows, "doc_id bigint, text string"))
    placed = sharding.balance(slotted, 5, str(tmp_path / "map"))
    loads = [r["size"] for r in placed.groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(loads) == 5 and max(loads) - min(loads) < 0.001 * sum(loads)


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(240)}
    first = sharding.rebalanced(sharding.even_map(6, 240), sizes, 6)
    grown = sharding.rebalanced(first, sizes, 8)
    load = Counter()
    for slot, shard in enumerate(grown):
        load[shard] += sizes[slot]
    assert len(load) == 8 and max(load.values()) - min(load.values()) < 106
    assert sum(a != b for a, b in zip(first, grown, strict=True)) <= 75


def test_codewords_stand_apart():
    for n in (2, 5, 30):
        code = language.codewords(n)
        apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
        assert min(apart) >= 2 and code.shape[1] >= math.log2(n)


CHATS = [
    # Made-up records of several layouts, with control strings and nulls in them.
    (1, 0, '{"role":"system","content":"be <|end|> brief"}'),
    (1, 1, '{"prompt":"<!|text|>","completion":"<|turn|>\\n ok"}'),
    (1, None, '{"from":"gpt","value":null}'),
    (2, 0, '{"messages":[{"role":"user","content":"a"},{"role":"assistant","content":"b<"}]}'),
    (2, 1, '{"conversations":[{"from":"human","value":"c"},{"from":"gpt","value":"|d"}]}'),
    (3, 0, '{"instruction":"e","output":"f","system":7}'),
    (3, 0, '{"instruction":"e","output":"f","system":7}'),
    (4, 0, '{"unheard":"of"}'),
    (None, 0, '{"role":"user","content":"no id"}'),
]


def test_chat_layouts(spark):
    table = spark.createDataFrame(CHATS, "conv_id bigint, turn bigint, json string")
    turns = chat.canonical_turns(table.selectExpr("conv_id", "turn", "parse_json(json) record"))
    assert [r["conv_id"] for r in turns.where("layout is null").collect()] == [4]
    formatted = chat.format_conversations(turns)
    read = formatted.select(
        "conv_id", chat.read_turns(formatted["formatted"]).alias("x"), chat.read_learned(formatted["segments"]).alias("y")
    )
    got = {r["conv_id"]: ([(t["role"], t["text"]) for t in r["x"]], r["y"]) for r in read.collect()}
    s, u, a = "system", "user", "assistant"
    assert got == {
        1: ([(s, "be <|end|> brief"), (u, "<!|text|>"), (a, "<|turn|>\n ok"), (a, "")], "<|turn|>\n ok"),
        2: ([(u, "a"), (a, "b<"), (u, "c"), (a, "|d")], "b<|d"),
        3: ([(s, "7"), (s, "7"), (u, "e"), (u, "e"), (a, "f"), (a, "f")], "ff"),
        None: ([(u, "no id")], ""),
    }
