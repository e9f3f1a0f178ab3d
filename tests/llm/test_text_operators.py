"""The text operators against brute-force versions, on small rows that the tests build.

All personal data, credentials and texts here are made up for the tests.
"""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from repotrace.llm import (byte_pair_encoding, fingerprints, mixing, personal_data, quality_model,
                           repeated_bytes, repetition, set_join, sharding, token_counts)
from repotrace.llm.common import small_side
from repotrace.llm.pieces import parts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, spans string, n string"


def rows_of(spark, texts, first=0):
    """Documents with two columns whose names the operators also use inside."""
    return spark.createDataFrame(
        [(first + i, t, f"s{i % 3}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)],
        SCHEMA)


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    base = [prose(rng, n) for n in (1, 2, 4, 5, 12, 60, 150, 400)]
    near = [base[6].replace(" ", "  ", 1), base[6] + " end", base[7] + " end", base[5].upper()]
    return [None, "", " \n\t", *base, *base[3:], *near, prose(rng, 20_000), "be " * 500, "😀 é\x1cx"]


RUNS = {
    "personal data": lambda d: personal_data.find_personal_data(d),
    "repetition": lambda d: repetition.repetition_rules(d),
    "mix": lambda d: mixing.mix_plan(d),
    "mixed": lambda d: mixing.mixed_documents(d),
    "groups": lambda d: set_join.similar_groups(d),
    "one of each group": lambda d: set_join.drop_similar(d),
    "repeats": lambda d: repeated_bytes.remove_repeats(d),
    "shards": lambda d: sharding.shard_documents(d),
    "next": lambda d: fingerprints.with_next(fingerprints.add_fingerprint(
        d, "text", "own"), "doc_id", ["text", "own"]),
}


@pytest.mark.parametrize("name", RUNS)
def test_empty_table_gives_no_rows(spark, name):
    assert RUNS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", [n for n in RUNS if n not in ("mixed", "one of each group")])
def test_null_and_repeated_rows_each_give_a_row(spark, name, odd_texts):
    table = rows_of(spark, odd_texts[:14])
    lost = table.withColumn("doc_id", F.lit(None).cast("long"))
    assert RUNS[name](table.unionByName(table).unionByName(lost)).count() == 42


def test_parts_join_to_the_text():
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices("ab \n\t\x85\xa0　é.", k=rng.randint(0, 30)))
        assert "".join(parts(text)) == text


def test_encoding_equals_tiktoken_and_decodes_to_the_text(odd_texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pair_encoding.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_pair_encoding.PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    encoder = byte_pair_encoding.Encoder(ranks)
    for text in [t or "" for t in odd_texts] + ["x" * 5000, "ab" * 999, " " * 77, "<|endoftext|>'s"]:
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text)
        assert encoder.decode(packed) == text.encode()


def test_common_words_stay_remembered_and_both_merges_agree(monkeypatch):
    ranks = byte_pair_encoding.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    merge, merged = byte_pair_encoding.merge_word, Counter()
    monkeypatch.setattr(byte_pair_encoding, "REMEMBERED", 100)
    monkeypatch.setattr(byte_pair_encoding, "merge_word",
                        lambda word, ranks: merged.update([word]) or merge(word, ranks))
    rng = random.Random(2)
    encoder = byte_pair_encoding.Encoder(ranks)
    for _ in range(1000):
        encoder.encode("qzcommon " + prose(rng, 1))
    assert merged[b"qzcommon"] == 1
    plain = {word: merge(word, ranks) for word in merged}
    monkeypatch.setattr(byte_pair_encoding, "SHORT", 0)
    assert plain == {word: merge(word, ranks) for word in merged}


def test_token_counts_equal_the_library(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts + ["a <|endoftext|> b<|endoftext|>", "x  y \n\n z"]
    library = token_counts.TokenCounter(path).tokenizer
    got = {r.doc_id: r for r in token_counts.token_counts(rows_of(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (
            n, len((text or "").encode()), n > 512)


def test_repetition_counts_against_brute_force():
    rng = random.Random(5)
    texts = ["".join(rng.choices("aab  \n\t#é", k=rng.randint(0, 70))) for _ in range(150)]
    measures, words, longest = repetition.repetition_measures(pa.array(texts))
    for i, text in enumerate(texts):
        w = WORDS.findall(text)
        windows = Counter(tuple(w[j:j + 3]) for j in range(len(w) - 2))
        covered = {j + k for j in range(len(w) - 2) if windows[tuple(w[j:j + 3])] > 1
                   for k in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        best = [max((k for j in range(len(w)) if j != p
                     for k in range(len(w) - max(j, p) + 1) if w[j:j + k] == w[p:p + k]),
                    default=0) for p in range(len(w))]
        assert [int(measures[m][i]) for m in measures] == [
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), max(best, default=0)]
        assert longest[words.first[i]:words.first[i + 1]].tolist() == best


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        v = int(c) * (1 + i % 2)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern, valid in [
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h, d: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             lambda h, d: all(int(x) <= 255 for x in h.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda h, d: 16 <= len(d) <= 19 and luhn(d)),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda h, d: 8 <= len(d) <= 15)]:
        found += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text)
                  if valid(m.group(), re.sub("[^0-9]", "", m.group()))]
    return ",".join(found)


def test_base_spans_equal_the_plain_patterns(spark):
    rng = random.Random(2)
    atoms = ["1", "2", "25", ".", "-", " ", "(", ")", "+", "@", "a", "b.c", "é", "😀", "\n", "_",
             "4111 1111 1111 1111", "10.0.0.1", "+1 555 123-4567", "a@b.cd"]
    texts = ["".join(rng.choices(atoms, k=rng.randint(0, 50))) for _ in range(800)]
    texts += [None, "", "a@b.c " * 1500]
    found = personal_data.find_personal_data(rows_of(spark, texts)).select(
        "doc_id", personal_data.listed(F.col("base")).alias("base"), "base", "spans")
    for r in found.toDF("doc_id", "listed", "base", "spans").collect():
        assert r.listed == plain_spans(texts[r.doc_id] or "")
        assert set(r.base) <= set(r.spans)


def test_masking_replaces_exactly_the_spans(spark):
    text = "😀 write a@b.com or +1 555 123-4567 now"
    found = personal_data.find_personal_data(rows_of(spark, [text, "clean"]), keep=["text"])
    got = [r[0] for r in found.orderBy("doc_id").select(
        personal_data.masked(F.col("text"), F.col("spans"))).collect()]
    assert got == ["😀 write [EMAIL] or [PHONE] now", "clean"]


def grams(text, n):
    w = WORDS.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs_comparison(spark, odd_texts, n, percent):
    rng = random.Random(8)
    texts = list(odd_texts)
    for size in (6, 12, 17, 25, 120):
        # a chain and a crowd of near copies, so that groups need several links to close
        words = prose(rng, size).split()
        for _ in range(40):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(size)] = "new" + str(rng.randint(0, 3))
            texts.append(" ".join(copy))
            words = copy if rng.random() < 0.3 else words
    sets, of = [grams(t, n) for t in texts], list(range(len(texts)))

    def root(i):
        return i if of[i] == i else root(of[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                of[max(root(i), root(j))] = min(root(i), root(j))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(
        rows_of(spark, texts), words_each=n, percent=percent).collect()}
    assert got == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_repeated_bytes_against_brute_force(spark):
    rng = random.Random(3)
    passages = [prose(rng, 130) for _ in range(4)]
    texts = [None, "", "é" * 700, *passages]
    for _ in range(40):
        cut = rng.choice(passages)
        a = rng.randrange(len(cut) // 2)
        texts.append(prose(rng, 30) + cut[a:a + rng.randint(380, 500)] + prose(rng, 30))
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    got = {r.doc_id: r for r in repeated_bytes.remove_repeats(rows_of(spark, texts)).collect()}
    assert sum(r.n_removed for r in got.values()) > 4000
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for j in range(len(d) - 399):
            if windows[d[j:j + 400]] > 1:
                gone[j:j + 400] = b"\1" * 400
        assert bytes(got[i].kept) == bytes(x for x, g in zip(d, gone) if not g)
        assert (got[i].n_removed, got[i].n_spans) == (
            sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_hashing_a_large_batch_of_texts_takes_little_memory():
    rng = random.Random(8)
    texts = pa.array(["".join(rng.choices("abcdefgh ", k=2_000)) for _ in range(2_000)])
    tracemalloc.start()
    try:
        found = sum(len(repeated_bytes.stretches(part, 400, 160)[0])
                    for _, _, part in repeated_bytes._parts(texts, 400))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 2_000 and peak < 50 << 20


def test_a_passage_in_very_many_texts_is_not_compared_in_one_task(spark, monkeypatch):
    rng = random.Random(12)
    letters = "abcdefghijklmnop"
    passage = "".join(rng.choices(letters, k=350))
    tails = ["".join(rng.choices(letters, k=80)) for _ in range(30)]
    texts = ["".join(rng.choices(letters, k=300)) + passage + (tails[i % 30] if i % 100 == 0 else "")
             + "".join(rng.choices(letters, k=300)) for i in range(6_000)]
    largest, compare = [], repeated_bytes._compare

    def watched(cut, length):
        largest.append(max((r["count"] for r in cut.groupBy("anchor").count().collect()), default=0))
        return compare(cut, length)

    monkeypatch.setattr(repeated_bytes, "_compare", watched)
    got = {r.doc_id: bytes(r.kept).decode() for r in
           repeated_bytes.remove_repeats(rows_of(spark, texts)).collect()}
    assert largest and max(largest) <= 5_000
    windows = Counter(hash(t[i:i + 400]) for t in texts for i in range(len(t) - 399))
    for i, t in enumerate(texts):
        twice = [j for j in range(len(t) - 399) if windows[hash(t[j:j + 400])] > 1]
        gone = {k for j in twice for k in range(j, j + 400)}
        assert got[i] == "".join(c for k, c in enumerate(t) if k not in gone)
    assert sum(got[i] != t for i, t in enumerate(texts)) == 60


def test_fingerprints_estimate_similarity(spark, odd_texts):
    marked = fingerprints.with_next(fingerprints.add_fingerprint(
        rows_of(spark, odd_texts), "text", "own"), "doc_id", ["own"], rows_per_range=3)
    got = {r.doc_id: r.likeness for r in marked.select("doc_id", fingerprints.likeness(
        F.col("own"), F.col("next_own")).alias("likeness")).collect()}
    five = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
            for w in (WORDS.findall(t or "") for t in odd_texts)]
    for i, a in enumerate(five):
        b = five[(i + 1) % len(five)]
        assert got[i] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.2)


def test_sources_meet_their_targets(spark):
    rng = random.Random(9)
    texts = [prose(rng, rng.randint(1, 40)) for _ in range(900)]
    plan = mixing.mix_plan(rows_of(spark, texts)).collect()
    by_source = {}
    for r in plan:
        assert r["size"] == len(WORDS.findall(texts[r.doc_id])) and r.taken <= 3 * r["size"]
        by_source.setdefault(r.source, []).append(r)
    assert len(by_source) == 4
    assert sum(rs[0].target for rs in by_source.values()) == pytest.approx(sum(r["size"] for r in plan))
    for rs in by_source.values():
        assert rs[0].source_size == sum(r["size"] for r in rs)
        assert sum(r.taken for r in rs) == round(rs[0].target)
        assert sum(r.part > 0 for r in rs) <= 1
        assert rs[0].target <= 3 * rs[0].source_size
    again = mixing.mix_plan(rows_of(spark, texts)).collect()
    assert Counter(plan) == Counter(again)


def test_the_mix_is_the_source_read_in_hash_order_up_to_its_budget(spark):
    rng = random.Random(10)
    texts = [prose(rng, rng.randint(0, 30)) for _ in range(300)] + [None, " \n", prose(rng, 4000)]
    docs = rows_of(spark, texts)
    plan = {r.doc_id: r for r in mixing.mix_plan(docs).collect()}
    places = spark.createDataFrame([(i, r["size"]) for i, r in plan.items()], "doc_id long, size long")
    place = {r.doc_id: r.place for r in places.select("doc_id", F.shiftrightunsigned(
        F.xxhash64(F.lit(17), "doc_id", "size"), 1).alias("place")).collect()}
    taken = Counter()
    for source in {r.source for r in plan.values()}:
        ids = sorted((i for i, r in plan.items() if r.source == source), key=place.get)
        words = [i for i in ids for _ in range(plan[i]["size"])]
        budget = round(plan[ids[0]].target)
        taken.update((words * (budget // max(1, len(words)) + 1))[:budget])
    assert {i: r.taken for i, r in plan.items()} == {i: taken[i] for i in plan}

    mixed = Counter()
    for r in mixing.mixed_documents(docs).collect():
        assert (r.text or "") == (texts[r.doc_id] or "")[:len(r.text or "")]
        mixed[r.doc_id] += len(WORDS.findall(r.text or ""))
    assert +mixed == taken


@pytest.mark.parametrize("text", ["one  two\n\tthree four ", " \x0b one two \r\nthree", "one two three"])
def test_first_words_keep_their_white_space(spark, text):
    for n in (1, 2, 3):
        end = list(WORDS.finditer(text))[n - 1].end()
        assert spark.range(1).select(mixing.first_words(F.lit(text), F.lit(n))).first()[0] == text[:end]


def test_targets_share_the_excess_of_capped_sources(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 890)],
                                  "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # weights 1, 2, 3 and 1; b and c stop at three times their size, the rest share 1670
    assert got == {"a": 835.0, "b": 30.0, "c": 300.0, None: 835.0}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"text {i // 4}" if i < 200 else "one text" if i < 500 else f"own {i}"
             for i in range(1003)]
    got = sharding.shard_documents(rows_of(spark, texts)).collect()
    slots, shards = {}, {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for t, s in shards.items() if t != "one text") <= 2


@pytest.mark.parametrize("grouped", [3800, 4000])
def test_equal_texts_meet_when_few_or_no_places_are_free(spark, grouped):
    texts = [f"text {i // 4}" if i < grouped else f"own {i}" for i in range(4000)]
    shards, sizes = {}, Counter()
    for r in sharding.shard_documents(rows_of(spark, texts)).collect():
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] += 1
    assert set(sizes.values()) == {500}
    assert sum(len(s) > 1 for s in shards.values()) == 0


def test_a_very_long_text_does_not_end_the_training_sample(spark):
    rng = random.Random(10)
    ids = rows_of(spark, ["x"] * 200).where(~quality_model.held_out(F.col("doc_id")))
    order = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id")).collect()]
    texts = [prose(rng, 20) for _ in range(200)]
    texts[order[0]] = "long " * 20_000
    docs = rows_of(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality_model.fit_quality_model(docs, labels, sample_chars=90_000)
    assert model.examples == len(order) - 1


def test_nothing_is_dropped_without_labelled_documents(spark):
    docs = rows_of(spark, ["one text", "another", None])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs, labels)
    assert quality_model.drop_low_quality(docs, model).count() == 3


def test_quality_model_on_held_out_rows(spark):
    rng = random.Random(6)
    texts = [prose(rng, 80) if i % 3 else prose(rng, 40).upper().replace(" ", "!! ")
             for i in range(600)]
    docs = rows_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)],
                                   "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs, labels, sample_rows=300)
    scored = quality_model.score_quality(docs, model).withColumn(
        "held", quality_model.held_out(F.col("doc_id"))).collect()
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held and r.doc_id < 600]
    assert len(held) > 100
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held]) > 0.95


def test_near_copies_are_compared_with_few_leaders(spark, monkeypatch):
    # a crowd of texts made for the test that differ from each other in up to four of 200 words
    texts = []
    for i in range(300):
        words = [f"w{k}" for k in range(200)]
        words[i * 7 % 200], words[i * 31 % 199] = f"a{i}", f"b{i}"
        texts.append((i, " ".join(words)))
    compared, write = [], set_join.written

    def counted(df, job):
        table = write(df, job)
        if job == "set-pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(set_join, "written", counted)
    groups = set_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}
    assert sum(compared) <= 4 * len(texts)


def test_small_side_counts_the_values_of_arrays(spark):
    table = spark.createDataFrame([(i, list(range(50))) for i in range(10)], "name long, spans array<long>")
    assert small_side(table, 100) is table
    assert small_side(table, 1_000) is not table


def test_the_mix_never_shuffles_texts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "small_side", lambda df: small_side(df, 100))
    docs = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"),
                                   F.repeat(F.lit("word "), (F.col("id") % 9).cast("int")).alias("text"))
    plan = mixing.mixed_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_only_texts_with_repeats_are_shuffled(spark, monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh", k=900)) for _ in range(60)]
    texts[7] = texts[3][:450] + texts[7]
    want = sorted(map(tuple, repeated_bytes.remove_repeats(rows_of(spark, texts)).collect()))
    monkeypatch.setattr(repeated_bytes, "small_side", lambda df: df)
    got = repeated_bytes.remove_repeats(rows_of(spark, texts))
    assert sorted(map(tuple, got.collect())) == want
    assert [r[0] for r in want if r[2]] == [3, 7]
    named = rows_of(spark, texts).select("doc_id", F.struct(
        F.xxhash64("text").alias("hash"), F.length("text").alias("size")).alias("name"))
    side = named.where("doc_id IN (3, 7)").select("name", F.lit(1).alias("spans"))
    met = repeated_bytes._with_texts(named, side, every_text=True)
    assert met.where("spans = 1").count() == 2 and met.count() == 60
    assert repeated_bytes._with_texts(named, side).count() == 2


def test_only_stretches_with_shared_anchors_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "small_side", lambda df: df)
    rows = spark.range(2_000).select(F.xxhash64("id").alias("anchor"), F.col("id").alias("start"))
    met = repeated_bytes._with_anchors(rows, rows.where("start % 100 = 0").select("anchor"))
    assert {r.start for r in met.collect()} == set(range(0, 2_000, 100))
    assert "listed(" in met._jdf.queryExecution().optimizedPlan().toString()
