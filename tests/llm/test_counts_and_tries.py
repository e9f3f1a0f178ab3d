"""Phrases, likelihoods and conversation tries against brute-force versions, on small rows that the
tests build. All texts and chat turns here are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from repotrace.llm import lattice_model, phrases, prefix_trie, repeated_bytes
from repotrace.llm.common import FILTER_BITS
from repotrace.llm.word_ids import WordReader, text_ids

SCHEMA = "doc_id long, text string, lang string, n string, id string, ids string"
LOWER = {i: i + 32 for i in range(65, 91)}


def documents(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame(
        [(i, t, ("xx", "yy", None)[i % 3], "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["a", "B", "the", "Of", "é", "ünd", "x1"]
    return [None, "", " \t\n", "one", "!?.", "nowhitespace" * 500] + [
        "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", ", ", "\n"]) for _ in range(n))
        for n in [3, 10, 40, 40, 200, 3000] * 3]


@pytest.mark.parametrize("size", [1, 7, 64, 1 << 20])
def test_blocks_of_any_size_hold_the_same_words(texts, size):
    reader = WordReader(phrases.BLANKS, phrases.BREAKS, size)
    got = [[] for _ in texts]
    for block in reader.blocks(pa.array(texts)):
        for row, word, joined in zip(block.row, block.words(np.arange(len(block.ids))).to_pylist(),
                                     block.joined):
            got[row] += [word] if joined else [None, word]
    for text, words in zip(texts, got):
        want = []
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            want += [None, *own] if own else []
        assert words == want


def brute_collocations(rows, least, longest, top):
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", [Counter() for _ in range(longest + 1)])
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                own[k].update(zip(*[words[i:] for i in range(k)]))
    found = []
    for lang, c in counts.items():
        n, out = sum(c[1].values()), []
        frequent = {p: a for k in range(2, longest + 1) for p, a in c[k].items() if a >= least}
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * n // (c[k][p[:k]] * c[len(p) - k][p[k:]]), k) for k in range(1, len(p)))
            out.append((-score, -a, " ".join(p).encode(), c[k][p[:k]], c[len(p) - k][p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s)
                  for i, (s, a, p, l, r) in enumerate(sorted(out)[:top], 1)]
    return sorted(found)


def test_collocations_against_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "PARTITION_WORDS", 1000)
    table = documents(spark, texts)
    got = phrases.collocations(table, least=5, longest=5, top=40).collect()
    want = brute_collocations([(r.text, r.lang) for r in table.collect()], 5, 5, 40)
    assert sorted(tuple(r) for r in got) == want and len(want) > 80


def test_only_frequent_pairs_pass_the_hash_count(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "HELD_PAIRS", 100)
    counts = Counter()
    for block in WordReader(phrases.BLANKS, phrases.BREAKS).blocks(pa.array(texts * 2)):
        ids = block.ids ^ text_ids(["xx"])
        pairs = np.stack([ids[:-1], ids[1:]], 1)[block.joined[1:]]
        counts.update(phrases.phrase_hash(pairs).astype(np.uint32).view(np.int32).tolist())
    least = sorted(counts.values())[len(counts) // 2] + 1
    table = spark.createDataFrame([(t, "xx") for t in texts * 2], "text string, lang string")
    every_word = np.full((1 << FILTER_BITS) // 8, 255, np.uint8)
    got = phrases._pair_hashes(table, every_word, 3, least).collect()
    assert sorted(map(tuple, got)) == sorted((h, n) for h, n in counts.items() if n >= least)
    assert 0 < len(got) < len(counts)


def test_phrase_trie_counts_when_containers_burst_and_leave(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 10)
    rng = np.random.default_rng(1)
    trie, seen, want = phrases.PhraseTrie(3), Counter(), Counter()
    for _ in range(20):
        ids = rng.integers(0, 6, (50, 3)).astype(np.uint64)
        want.update(map(tuple, ids.tolist()))
        trie.add(ids)
        for keep in (60, 0):
            found, n = trie.spill(keep)
            assert trie.size <= keep
            for row, count in zip(found.tolist(), n.tolist()):
                seen[tuple(row)] += count
    assert seen == want


def segmentations(word, scores):
    """The summed probability of all ways to cut a word, one by one."""
    if not word:
        return 1.0
    return sum(p * segmentations(word[len(piece):], scores) for piece, p in scores.items()
               if word.startswith(piece))


def test_lattice_sums_all_segmentations():
    scores = {b" ": .1, b"a": .2, b"b": .1, b"ab": .25, b" a": .15, b"ba": .05, b"aba": .15}
    lattice = lattice_model.Lattice(list(scores), np.log(list(scores.values())))
    for word in (b"a", b"ab", b"abab", b"abaabba"):
        assert math.exp(lattice.log_probability(word)) == pytest.approx(segmentations(b" " + word, scores))
        # every byte of the word and its start mark is covered once by the expected pieces
        sums = [0.0] * len(scores)
        lattice.add_expected(word, sums)
        assert sum(n * len(piece) for n, piece in zip(sums, scores)) == pytest.approx(len(word) + 1)
    assert math.isfinite(lattice.log_probability(b"ab" * 50_000))


def test_base_scores_against_brute_force_and_new_words_score_lower(spark, texts):
    pieces = lattice_model.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = documents(spark, texts + ["of the of the", "qj zzkq vvxw"])
    trains = F.col("doc_id") < len(texts)
    got = {r.doc_id: r for r in lattice_model.score_texts(table, pieces, trains).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(LOWER)) for r in table.collect()]
    c = Counter(w for own in words[:-2] for w in own)
    tokens, types = sum(c.values()) + len(texts), len(c) + 1
    for i, own in enumerate(words):
        base = sum(math.log10((c[w] + 1) / (tokens + types + 1)) for w in own) + math.log10(
            (len(texts) + 1) / (tokens + types + 1))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(own) + 1, sum(w in c for w in own) + 1, tokens)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert got[len(words) - 2].score / 5 > got[len(words) - 1].score / 4


def test_likelihood_without_training_rows(spark, texts):
    pieces = [b"a", b" "] + [bytes([b]) for b in range(256) if b not in b"a "]
    got = lattice_model.score_texts(documents(spark, texts[:8]), pieces, F.lit(None).cast("boolean")).collect()
    assert len(got) == 8 and all(r.n_known == r.train_tokens == 0 and r.score < 0 for r in got)


def brute_trie(conversations):
    members, below = defaultdict(list), defaultdict(set)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                below[turns[:d - 1]].add(turns[:d])
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = sum(saved[b] for b in below[node]) + (
            (len(own) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        rows.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(below[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("run_bytes", [1, 300, 1 << 20])
def test_trie_against_brute_force(spark, run_bytes, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN_BYTES", run_bytes)
    rng = random.Random(5)
    rows, want = [], {}
    for c in range(120):
        turns = [(rng.choice(["user", "bot", None]), rng.choice(["hi", "é", "", None, str(rng.random())]))
                 for _ in range(rng.choice([1, 2, 3, 5, 60]))]
        if c % 3:
            turns = [("user", "hello")] * (c % 5 + 1) + turns[:c % 2]
        rows += [(c, i if i else None, role, text, "x", "y") for i, (role, text) in enumerate(turns)]
        want[c] = tuple((role or "", text or "") for role, text in turns)
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, n string")
    lists = prefix_trie.turn_lists(table).unionByName(
        spark.createDataFrame([(500, []), (501, None)], "conv_id long, turns array<binary>"))
    want |= {500: (), 501: ()}
    got = prefix_trie.prefix_trie(lists).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == brute_trie(want)


def test_radix_nodes_keep_children_through_all_layouts():
    node, rooms = prefix_trie.RadixNode(b""), set()
    order = random.Random(2).sample(range(256), 256)
    for n, byte in enumerate(order, 1):
        node.put(byte, prefix_trie.RadixNode(bytes([byte])))
        rooms.add(node.room)
        assert [c.edge[0] for c in node.in_order()] == sorted(order[:n])
    assert rooms == {4, 16, 48, 256} and node.child(7).edge == b"\x07"


@pytest.mark.parametrize("run", [
    lambda d: phrases.collocations(d),
    lambda d: lattice_model.score_texts(d, [bytes([b]) for b in range(256)], F.lit(True)),
    lambda d: prefix_trie.prefix_trie(prefix_trie.turn_lists(d, "doc_id", "doc_id", "lang", "text"))])
def test_empty_table_gives_no_rows(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeats_in_texts_longer_than_a_batch(spark, monkeypatch):
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared = noise(900)
    table = documents(spark, [noise(5000) + "1" + shared + "2" + noise(4000), noise(100) + "3" + shared, noise(3000)])
    want = sorted(map(tuple, repeated_bytes.remove_repeats(table).collect()))
    monkeypatch.setattr(repeated_bytes, "BATCH_BYTES", 700)
    assert sorted(map(tuple, repeated_bytes.remove_repeats(table).collect())) == want
    assert [r[2] for r in want] == [900, 900, 0]
