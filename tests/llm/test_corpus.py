"""Corpus operators against brute force, exact round trips and held-out rows.
All texts, names, numbers and credentials here are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from tillroll.llm import credentials, leaks, packing, personal, repeats, similar
from tillroll.llm.chat import escape, format_conversations, read_back, unescape
from tillroll.llm.neighbors import nearest_vectors
from tillroll.llm.quality import isotonic, score_quality
from tillroll.llm.sharding import assign_shards
from tillroll.operators import links as graph

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, extra=""):
    """Rows with clashing extra columns; ``texts`` maps ids to texts."""
    rows = [(i, t, "en", "src0", len(t or "")) for i, t in texts]
    frame = spark.createDataFrame(rows, DOCS)
    return frame.selectExpr("*", "'x' AS component_id", "1 AS start", "'y' AS spans", "2 AS cell")


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 160))) for _ in range(120)]
    line = " ".join(words[:14])
    for i in range(0, 60, 3):  # near copies, exact copies and a line that many share
        w = texts[i].split()
        w[rng.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
        texts.append(texts[i])
        texts.append(texts[i + 1] + " " + line + " " + texts[i + 2][:40])
    return [(i, t) for i, t in enumerate([*texts, None, "", "  ", "a", "a", "é" * 60, "x" * 5000])]


def components(pairs, ids):
    above = {i: i for i in ids}

    def top(x):
        return x if above[x] == x else top(above[x])

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        above[b] = a
    return {i: top(i) for i in ids}


def test_components_of_chains_stars_and_nothing(spark, monkeypatch):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(25)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 300), (300, 200)]
    edges += [(rng.randrange(400, 440), rng.randrange(400, 440)) for _ in range(20)]
    wanted = components(edges, {x for e in edges if e[0] != e[1] for x in e} | {7})
    for limit in (200_000, 3):
        monkeypatch.setattr(graph, "ONE_TASK_EDGES", limit)
        found = graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
        assert {r["node"]: r["component"] for r in found} == wanted
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_all_pairs(spark, prose, words, percent, monkeypatch):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}

    sets = {i: shingles(t) for i, t in prose}
    pairs = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0
    ]
    wanted = components(pairs, sets)
    for weight in (1_500_000, 700):  # the second cuts blocks into chunks
        monkeypatch.setattr(similar, "CHUNK_WEIGHT", weight)
        rows = similar.similar_groups(documents(spark, prose), words, percent).collect()
        assert {r["doc_id"]: r["component_id"] for r in rows} == wanted
        assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in sets.items()}
    kept = similar.keep_one_of_each(documents(spark, prose), words=words, percent=percent)
    assert {r["doc_id"] for r in kept.collect()} == set(wanted.values())


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_rare_shingle(percent):
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 3, similar.COUNTERS)
    for n in [*range(1, 60), 127, 128, 160]:
        both = -(-n * percent // 100)  # as few in common as the larger set allows
        for other in {both, n}:
            common = both if other == both else -(-2 * n * percent // (100 + percent))
            pool = np.unique(rng.integers(0, 2**63, 3 * n + 3, np.uint64))
            mixed = rng.permutation(pool)
            a, b = mixed[:n], np.concatenate([mixed[:common], mixed[n:n + other - common]])
            assert 100 * common >= percent * (n + other - common)
            assert np.intersect1d(*(similar.rarest(np.sort(s), percent, counts) for s in (a, b))).size


def test_a_common_line_does_not_bring_short_documents_together(spark):
    rng = random.Random(10)
    line = " ".join(f"common{i}" for i in range(14))
    texts = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(25)) + " " + line) for i in range(2000)]
    raw = documents(spark, texts).selectExpr("doc_id", "CAST(text AS binary) AS raw")
    keys = similar.signatures(raw, 5, 80).selectExpr("doc_id", "explode(keys) AS key").groupBy("key").count()
    assert keys.agg({"count": "max"}).first()[0] <= 20


@pytest.mark.parametrize("percent", [40, 80, 90])
def test_small_sets_at_the_threshold_share_a_pair(percent):
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 3, similar.COUNTERS)
    for n in [*range(1, 40), 127, 160]:
        for other in range(-(-n * percent // 100), n + 1):
            common = similar.needed(n, other, percent)
            mixed = rng.permutation(np.unique(rng.integers(0, 2**63, 3 * n + 3, np.uint64)))
            a, b = mixed[:n], np.concatenate([mixed[:common], mixed[n:n + other - common]])
            assert np.intersect1d(*(similar.rare_keys(np.sort(s), percent, counts) for s in (a, b))).size


def test_chance_phrases_do_not_chain_short_documents(spark, monkeypatch):
    # Few counters are as full as all of them are for a large corpus. The texts are made up.
    monkeypatch.setattr(similar, "COUNTERS", 1 << 12)
    rng = random.Random(11)
    phrases = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(6)) for _ in range(2000)]
    texts = [(i, " ".join(rng.choice(phrases) for _ in range(6))) for i in range(2000)]
    raw = documents(spark, texts).selectExpr("doc_id", "CAST(text AS binary) AS raw")
    keys = similar.signatures(raw, 5, 80).selectExpr("doc_id", "explode(keys) AS key").distinct()
    met = keys.groupBy("key").agg({"doc_id": "min"}).toDF("key", "a").join(keys, "key").selectExpr("a", "doc_id AS b")
    largest = graph.connected_components(met).groupBy("component").count().agg({"count": "max"}).first()[0]
    assert (largest or 0) < 50


def test_a_key_of_many_copies_leaves_few_rows_and_all_connections(spark):
    rng = random.Random(12)
    rows = [(i, [1, 2, -3, 100 + i] if i % 3 else [rng.randrange(10**4, 10**4 + 900), -i]) for i in range(3000)]
    known = spark.createDataFrame(rows + [(3000, [])], "doc_id long, keys array<long>").repartition(2)
    few = similar.meeting_keys(known)
    assert few.groupBy("key").count().agg({"count": "max"}).first()[0] <= 2  # one of each task

    def groups(keyed):
        met = keyed.groupBy("key").agg({"doc_id": "min"}).toDF("key", "a").join(keyed, "key").selectExpr("a", "doc_id AS b")
        return sorted(map(tuple, graph.connected_components(met).collect()))

    wanted = groups(known.selectExpr("doc_id", "explode(keys) AS key"))
    assert groups(few) == wanted and len(wanted) > 2000


def test_small_similar_sets_share_a_key():
    # 30 shingles and 7 more: of 32 equal ranges of hashes, none holds two of the 30 without one of the 7.
    rng = np.random.default_rng(2)
    for _ in range(20):
        part = rng.permutation(32).astype(np.uint64)
        places = np.concatenate([part[:7], part[:7], part[7:23], part[:7]])
        shingles = places << np.uint64(59) | rng.integers(0, 2**59, 37, np.uint64)
        small, large = (similar.partition_keys(np.sort(s), 80) for s in (shingles[:30], shingles))
        assert len(np.intersect1d(small, large))


def test_repeats_equal_a_scan_of_all_strings(spark, prose, monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", 500)
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(documents(spark, prose)).collect()}
    seen = set()
    for i, text in prose:
        raw = (text or "").encode()
        strings = [raw[p:p + 50] for p in range(len(raw) - 49)]
        gone = {q for p, s in enumerate(strings) if s in seen for q in range(p, p + 50)}
        seen.update(strings)
        kept = bytes(c for p, c in enumerate(raw) if p not in gone)
        runs = sum(p - 1 not in gone for p in gone)
        r = rows[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(raw), len(gone), runs)
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_chat_reads_back_exactly(spark):
    turns = [
        (1, 0, "user", " <|end|> </s>[INST] ok [/INST] <\\|text|>"), (1, 1, "assistant", " <|turn|>é日本\n\n<\\\\|end|><"),
        (1, 2, "assistant", "!!"), (2, 0, "assistant", None), (3, None, None, "x"), (4, 1, "assistant", "b"), (4, 0, "user", "a"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for part_chars in (1_000_000, 1):
        rows = {r["conv_id"]: r for r in read_back(format_conversations(frame, path, part_chars=part_chars)).collect()}
        for conv in (1, 2, 3, 4):
            mine = sorted((t for t in turns if t[0] == conv), key=lambda t: t[1] or 0)
            said = "".join(t[3] or "" for t in mine if t[2] == "assistant")
            whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in mine)
            r = rows[conv]
            assert (r["n_turns"], r["loss_chars"]) == (len(mine), len(said))
            assert r["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
            assert r["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()


def test_escaping_is_reversible():
    rng = random.Random(3)
    parts = ["<", "[", "\\", "|", "/", "s>", "INST]", "end|>", "SYS]", "<SYS>>", "a"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert not re.search(r"<\||</?s>|\[/?INST\]", escape(text))


def test_shards_are_full_and_gapless(spark, prose):
    rows = assign_shards(documents(spark, [*prose, (None, "no id"), (None, "no id")]), shards=16).collect()
    sizes = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(16)]
    assert len(rows) == len(prose) + 2 and all(s == list(range(len(s))) for s in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    texts = dict(prose)
    for r in rows:
        if r["doc_id"] is not None:
            raw = (texts[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
    assert assign_shards(documents(spark, [])).count() == 0


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 24))
    vectors[700:1000] = vectors[699]  # a common vector, with ties to settle by id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, frame.where("vec_id % 50 = 0"), k=5).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        near = units @ units[q]
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(near[i], 12), i))[:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert all(abs(s - near[i]) < 1e-12 for _, i, s in mine)
        hits += len(set(best) & {i for _, i, _ in mine})
    assert hits >= 0.9 * 150


def test_neighbours_fill_up_from_far_vectors(spark):
    rng = np.random.default_rng(5)
    cluster = rng.normal(size=24)
    rows = [(i, (cluster + 0.001 * rng.normal(size=24)).tolist()) for i in range(1, 40)]  # all far from the query
    rows += [(0, (-cluster).tolist()), (100, [1.0, 0.0]), (101, [-1.0, 0.1]), (102, [0.0, -1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, frame.where("vec_id IN (0, 100)"), k=5).collect()
    assert sorted(r["rank"] for r in found if r["query_id"] == 0) == [1, 2, 3, 4, 5]
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 100] == [102, 101]


def test_edit_distance_and_leaks(spark):
    def nearest(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row), row.index(min(row))

    rng = random.Random(6)
    for _ in range(500):
        item = "".join(rng.choice("ab") for _ in range(rng.randint(1, 80)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        edits, end = nearest(item, text)
        found = leaks.best_match(item, text, 99)
        assert found[0] == edits and (found[1] == end or edits == len(item))

    item = "The quick brown foxes, having jumped over lazy dogs, went home to rest by the river."
    texts = [(1, f"before. {item} after"), (2, item.upper().replace("LAZY", "LAZ")), (3, "before and after"), (4, None), (5, "")]
    items = spark.createDataFrame([(9, item), (10, "too short"), (11, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in leaks.find_leaks(documents(spark, texts), items).collect()}
    assert {k: r["edits"] for k, r in found.items()} == {1: 0, 2: 1}
    assert texts[0][1][found[1]["start"]:found[1]["end"]] == item.rstrip(".")
    assert sorted(r["doc_id"] for r in leaks.drop_leaks(documents(spark, texts), items).collect()) == [3, 4, 5]


def test_short_items_leak_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Name the capital!"), (2, "法国的首都是哪里"), (3, "café"), (4, "?!"), (5, "caf")], "item_id long, text string")
    texts = [(1, "Q: name the  capital."), (2, "rename the capitals"), (3, "请问法国的首都是哪里呢"), (4, "cafés"), (5, "a “café”")]
    found = leaks.find_leaks(documents(spark, texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"], r["start"], r["end"]) for r in found) == [
        (1, 1, 0, 3, 20), (3, 2, 0, 2, 10), (5, 3, 0, 3, 7),
    ]
    assert leaks.leak_finder([], 0.05)("any text") == []


def test_edits_follow_the_error_rate_at_every_length():
    item = "which river flows past tarsk"
    find = leaks.leak_finder([(1, item)], 0.05)
    assert find("q: Which river flows past Tarsk?") == [(1, 0, 3, 31)]
    assert [m[:2] for m in find("q: Which river flowz past Tarsk?")] == [(1, 1)]
    assert find("q: Which rivers flowed past Tarsk?") == []


def test_a_stray_piece_does_not_hide_a_leak():
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)]
    for _ in range(300):
        item = leaks.plain(" ".join(rng.choice(words) for _ in range(20)))
        budget = len(item) // 20
        cut = leaks.pieces(item, budget)
        leaked = list(item)
        for offset, piece in rng.sample(cut, budget):  # one edit in all pieces but one
            leaked[offset + rng.randrange(len(piece))] = "z"
        stray = "".join(rng.choice(cut)[1] for _ in range(3))
        text = f"{stray} {''.join(leaked)} {stray}"
        [(item_id, edits, _, _)] = leaks.leak_finder([(1, item)], 0.05)(text)
        assert (item_id, edits) == (1, leaks.best_match(item, leaks.plain(text), budget)[0])
    # Only the second of two equal pieces is whole, so it also fits a wrong place.
    item = "abcdefghijklmno " * 2 + "pqrstuvwxyzabcd " * 2 + "efghijklmnopqrst"
    leaked = "0" + item[1:32] + "0" + item[33:48] + "0" + item[49:64] + "0" + item[65:]
    assert leaks.leak_finder([(1, item)], 0.05)(leaked) == [(1, 4, 0, 80)]


def test_personal_data_spans_and_redaction(spark):
    card = "4111 1111 1111 1111"
    text = f"write to ann.lee@mail.example.org or +1 (504) 555-2652, host 10.0.0.255, pay {card}, not 1.2.3.999"
    texts = [(1, text), (2, None), (3, ""), (4, "nothing here at 12:30")]
    found = {r["doc_id"]: r["personal"] for r in personal.find_personal_data(documents(spark, texts)).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]] == [
        ("email", "ann.lee@mail.example.org"), ("ip", "10.0.0.255"), ("card", card), ("phone", "+1 (504) 555-2652"),
    ]
    assert not found[2] and not found[3] and not found[4]
    clean = {r["doc_id"]: r["text"] for r in personal.redact_personal_data(documents(spark, texts)).collect()}
    assert clean[1] == "write to [EMAIL] or [PHONE], host [IP], pay [CARD], not 1.2.3.999"
    assert (clean[2], clean[3], clean[4]) == (None, "", texts[3][1])


def test_base_patterns_match_their_plain_forms():
    rng = random.Random(7)
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "card": r"[0-9](?:[ -]?[0-9])+",
    }
    for _ in range(20_000):
        text = "".join(rng.choice("a1 .@-+5(4") for _ in range(rng.randint(0, 40)))
        assert [m.span() for m in re.finditer(plain["email"], text)] == list(personal.emails(text))
        assert [m.span() for m in re.finditer(plain["ip"], text)] == [m.span() for m in personal.IP.finditer(text)]
        cards = [m.span() for m in re.finditer(plain["card"], text) if len(personal.digits(m[0])) >= 13]
        assert cards == [m.span() for m in personal.CARD.finditer(text)]


def test_secrets_follow_constants():
    text = 'base = "q8Zr-71xKp#w"\ncolour = "dark green"\ndb_password = base\ntoken: abcdef123\npassword=short'
    found = [(k, text[s:e]) for k, s, e, _, _ in credentials.secrets_in(text)]
    assert found == [("literal", "q8Zr-71xKp#w"), ("assign", "token: abcdef123")]
    assert credentials.secrets_in("AKIA" + "Q" * 16 + " " + "0a" * 12) == [("access", 0, 20, None, 1.0), ("hex", 21, 45, None, 1.0)]
    assert credentials.secrets_in("") == []
    assert all(s[0] == "literal" for s in credentials.secrets_in("token=token: abcdef1"))  # patterns do not retry


def test_secrets_are_reported_whole():
    # Made-up credentials with punctuation inside.
    for text, value in (
        ('db_password = "Summer2024!xK#9pQz"', "Summer2024!xK#9pQz"), ("dbpassword='Summer2024 is \\'over'", "Summer2024 is \\'over"),
        ("see config: api_key=Summer2024!xK#9pQz now", "Summer2024!xK#9pQz"), ('{"token": "aaaaaa!b"}', "aaaaaa!b"),
    ):
        found = [(k, text[s:e]) for k, s, e, _, _ in credentials.secrets_in(text)]
        assert [k for k, _ in found] == ["assign", "literal"] and found[1][1] == value


def test_secrets_in_other_forms():
    value = "Zx81!kqPw99"  # made up
    forms = (
        "export DB_PASS={}", "key_secret = \"\"\"\n{}\n\"\"\"", "db_pwd = '''{}'''", "<conf>\n <password type='a'>{}</password></conf>",
        "auth_token: |\n  {}\nname: x", "  - db_pwd: >-\n      {}",
    )
    for form in forms:
        text = form.format(value)
        assert [(k, text[s:e]) for k, s, e, _, _ in credentials.secrets_in(text)] == [("literal", value)], text
    for joined in ('db_pwd = "Zx81!" + "kqPw99"', "db_pwd = 'Zx81!' 'kqPw99'"):
        assert [(k, joined[s:e]) for k, s, e, _, _ in credentials.secrets_in(joined)] == [("literal", joined[10:-1])]
    for clean in ("<title>Zx81!kqPw99</title>", "note: |\n  Zx81!kqPw99", "<password></password>", "pwd = \"\"\"", "db_pwd = 'a' + 'b'",
                  "<token>the next words</token>", "password: |\n  see the manual of the shop\n"):
        assert credentials.secrets_in(clean) == [], clean


def test_packing_fills_bins_at_any_number_of_tasks(spark):
    rng = random.Random(11)
    texts = [(i, "x" * rng.randint(20, 600)) for i in range(1500)]
    docs = documents(spark, texts).drop("source").selectExpr("*", "CAST(doc_id AS string) AS source", "doc_id AS own")
    for tasks in (1, 30):
        rows = packing.pack_documents(docs.repartition(tasks), capacity=2000, cluster_col="own").collect()
        assert sorted((r["doc_id"], r["text"]) for r in rows) == texts
        bins = {r["bin_id"] for r in rows}
        assert sum(len(t) + 1 for _, t in texts) > 0.97 * 2000 * len(bins)


def test_packing_keeps_texts_and_avoids_conflicts(spark, prose):
    rows = packing.pack_documents(documents(spark, prose), capacity=700).collect()
    texts: dict = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        texts[r["doc_id"]] = texts.get(r["doc_id"], "") + r["text"]
    assert texts == {i: t or "" for i, t in prose}
    fill: dict = {}
    for r in rows:
        fill[r["bin_id"]] = fill.get(r["bin_id"], 0) + r["n_bytes"] + 1
    assert max(fill.values()) <= 700
    place = packing.best_fit([5, 5, 4, 3, 3], list("abcde"), [1, 1, 2, 3, 4], 10)
    assert place == [0, 1, 0, 1, 2]


def test_quality_on_held_out_rows(spark):
    rng = random.Random(8)
    good = [" ".join(rng.choice(["the", "river", "runs", "home", "slowly"]) for _ in range(60)) + "." for _ in range(150)]
    bad = ["BUY!! NOW!! " * rng.randint(5, 40) for _ in range(150)]
    texts = [*enumerate([*good, *bad]), (900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i < 150), 0) for i in range(300)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    rows = score_quality(documents(spark, texts), labels).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 300]
    assert len(rows) == 302 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    assert sum(r["predicted"] == (r["doc_id"] < 150) for r in held) >= 0.95 * len(held)
    assert {r["score"] for r in score_quality(documents(spark, texts), labels.limit(0)).collect()} == {0.5}


def test_isotonic_is_the_nearest_rising_sequence():
    assert isotonic(np.array([1.0, 0.0, 2.0]), np.array([1.0, 3.0, 1.0])).tolist() == [0.25, 0.25, 2.0]
