"""Periodic runs and the prefix trie against brute force, and byte-level BPE against
the tiktoken library. All texts and turns here are made up for the tests."""

import hashlib
import os
import random

import pytest
import tiktoken

from tillroll.llm.bpe import SPLIT, decode_tokens, encode_texts, read_ranks
from tillroll.llm.prefixes import prefix_trie
from tillroll.llm.runs import find_runs, lyndon_lengths

DOCS = "doc_id bigint, text string, runs int, token_ids string"


def all_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[i:end + q]
            smaller = any(stretch[r:] == stretch[:-r] for r in range(1, q))
            if len(stretch) >= max(6, 4 * q) and not smaller:
                found.append((i, len(stretch), q))
            i = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths_equal_their_definition():
    rng = random.Random(3)
    for _ in range(500):
        w = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 14))]
        wanted = [
            max(m for m in range(1, len(w) - i + 1) if all(w[i:i + m] < w[i + t:i + m] for t in range(1, m)))
            for i in range(len(w))
        ]
        assert lyndon_lengths(w) == wanted


def test_runs_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "é x " * 8, "loop " * 60_000]
    for _ in range(400):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(1, 70))]
        start, period = rng.randrange(len(words)), rng.randint(1, 7)
        if rng.random() < 0.6:
            words = [words[i] if i < start else words[start + (i - start) % min(period, len(words) - start)] for i in range(len(words))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(5, texts[5], 1, "x")]
    found = find_runs(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row.doc_id] or "").encode().split()
        runs = [(0, 60_000, 1)] if row.doc_id == 8 else all_runs(words)
        assert (row.n_words, [(r.start, r.length, r.period) for r in row.runs]) == (len(words), runs)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert find_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    wanted = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz" * 2 + " '\n\t0123456789.,<|>" + "éñßżабвгд漢字仮名😀  "
    texts = [None, "", " ", "x" * 5000, "xy" * 4001, "é" * 60, "the" * 400, "<|endoftext|>", "we'll  go\r\n \n on "]
    texts += ["".join(rng.choice(letters) for _ in range(rng.choice([5, 80, 3000]))) for _ in range(60)]
    texts += ["".join(rng.choice(letters[:26]) for _ in range(20_000))]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(7, texts[7], 1, "x")]
    found = decode_tokens(encode_texts(spark.createDataFrame(rows, DOCS), path), path).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.token_ids == wanted.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_tokens(spark.createDataFrame([(1, [99_999_999])], "doc_id long, token_ids array<int>"), path).collect()


def trie_of(turns, forks):
    """The trie's rows from rebuilt conversations, by comparing whole prefixes."""
    stored = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        stored.setdefault(conv, []).append((role or "", text or ""))
    built = {c: stored.get(b, [])[:h] + stored.get(c, [])[h:] for c, b, h in forks}
    nodes = {tuple(t[:d]) for t in built.values() for d in range(len(t) + 1)}
    members = {n: sorted(c for c, t in built.items() if tuple(t[:len(n)]) == n) for n in nodes}
    rows = []
    for n in nodes:
        subtree = [m for m in nodes if m[:len(n)] == n]
        children = [m for m in subtree if len(m) == len(n) + 1]
        leaves = [m for m in subtree if not any(len(o) > len(m) and o[:len(m)] == m for o in subtree)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in subtree if m)
        ends = ",".join(str(c) for c in members[n] if len(built[c]) == len(n))
        rows.append((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_prefix_trie_equals_whole_prefixes(spark):
    rng = random.Random(6)
    turns = [
        (c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", None]), rng.choice(["a", "bb", "ü", "", None]))
        for c in range(90) for _ in range(rng.randint(0, 7))
    ]
    turns += turns[:20]
    forks = [(c, rng.choice([0, 1, 2, 500]), rng.randint(0, 5)) for c in range(95)]
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn int, role string, text string, digest string, depth int")
    found = prefix_trie(frame, spark.createDataFrame(forks, "conv_id long, base_id long, head int"))
    assert sorted(map(tuple, found.collect()), key=str) == trie_of(turns, forks)
    nothing = spark.createDataFrame([], "conv_id long, base_id long, head int")
    assert prefix_trie(frame, nothing).count() == 0
