"""Benchmark matches, conversation repair and whitening against brute-force versions, on small
rows made up for the test."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from research_signals.llm import benchmark_matches, conversation_repair, whitening


def windows(text, size):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    k = min(size, len(words))
    return words, [tuple(words[i:i + k]) for i in range(len(words) - k + 1)] if words else []


@pytest.mark.parametrize("part_words", [1 << 22, 40])
def test_benchmark_words_are_found_wherever_they_occur(spark, monkeypatch, part_words):
    monkeypatch.setattr(benchmark_matches, "PART_WORDS", part_words)
    monkeypatch.setattr(benchmark_matches, "SEGMENT_WORDS", 25)
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choice(["so", "la", "ré", "mi", "Fa", "do9"]) for _ in range(n))
    items = [(1, say(40)), (2, say(12)), (2, say(11)), (3, "la\n-- MI?so"), (4, None), (5, " .,"), (None, say(14)),
             (10, say(10)), (11, "nowhere")]
    items += [(12, items[0][1]), items[1]]
    long = say(300)
    texts = [None, "", "...", "La mi", "la mi so", say(60) + items[0][1].upper() + say(3), f"{items[6][1]}!", long, long,
             *(say(rng.randrange(80)) + "," + items[1][1] for _ in range(20)), items[7][1][:-1]]
    docs = spark.createDataFrame([(i, x, "x", 1) for i, x in enumerate(texts)],
                                 "doc_id long, text string, n_words string, items int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in benchmark_matches.find_matches(docs, bench).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, _ = windows(text, 10)
        hit, found = set(), set()
        for item, passage in items:
            for w in windows(passage, 10)[1]:
                for at in range(len(words) - len(w) + 1):
                    if tuple(words[at:at + len(w)]) == w:
                        hit.update(range(at, at + len(w)))
                        found.add(item)
        assert got[i]["n_words"] == len(words)
        assert [j for s in got[i]["spans"] for j in range(s["start"], s["end"])] == sorted(hit)
        assert got[i]["items"] == sorted(found - {None})
    clean = benchmark_matches.decontaminate(docs, bench)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, r in got.items() if not r["spans"]}
    assert benchmark_matches.find_matches(docs, bench.limit(0)).filter("size(spans) > 0").count() == 0
    assert benchmark_matches.find_matches(docs.limit(0), bench).count() == 0


def test_suffix_arrays_hold_long_texts_in_overlapping_shards(monkeypatch):
    rng = np.random.default_rng(2)
    text = rng.integers(0, 3, 500).astype(np.uint64)
    passages = benchmark_matches.Passages([text[200:212], text[5:8]], 10)
    whole = benchmark_matches.matches([text[:300], text[300:]], passages)
    monkeypatch.setattr(benchmark_matches, "SHARD_WORDS", 64)
    parts = benchmark_matches.matches([text[:300], text[300:]], passages)
    assert all((a == b).all() for a, b in zip(whole, parts, strict=True))


def brute_force(rows):
    """The cheapest edits of (role letter, fault) rows, by trying all of up to len + 3 edits."""
    best = (float("inf"), "", ())

    def follow(at, edits, cost, roles):
        nonlocal best
        if (cost, edits) > best[:2] or cost > 3 * len(rows) + 4:
            return
        if at == len(rows):
            if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r in roles)):
                best = min(best, (cost, edits, roles))
        for role in "ua":
            if cost + 2 <= best[0] and not roles[-3:] == ("+",) * 3:
                follow(at, edits + "I", cost + 2, (*roles, role))
        if at < len(rows):
            letter, fault = rows[at]
            follow(at + 1, edits + "D", cost + 3, roles)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                follow(at + 1, edits + "K", cost + extra, (*roles, letter))
                for role in "ua":
                    follow(at + 1, edits + "R", cost + 2 + extra, (*roles, role))

    follow(0, "", 0, ())
    return best


def test_edits_are_the_cheapest_and_first_of_their_cost():
    letters, faults = {"s": 1, "u": 2, "a": 3, "x": 0}, {"": 0, "truncated": 4, "blank": 8}
    rng = random.Random(4)
    cases = [c for n in range(3) for c in itertools.product(itertools.product("suax", faults), repeat=n)]
    cases += [[(rng.choice("suuaax"), rng.choice(["", "", "truncated", "blank"])) for _ in range(4)] for _ in range(60)]
    for rows in cases:
        cost, edits, _ = brute_force(rows)
        assert conversation_repair.cheapest_edits(bytes(letters[a] + faults[b] for a, b in rows)) == (cost, edits)


def test_long_conversations_are_repaired_as_by_a_full_table():
    rng = random.Random(6)
    for size in (17, 40, 301):
        turns = bytes(rng.choice([1, 2, 2, 3, 3, 0]) + rng.choice([0, 0, 4, 8]) for _ in range(size))
        ways = {0: (0, "")}
        for turn in turns:
            after = {}
            for (a, (cost, edits)), b in itertools.product(ways.items(), range(4)):
                step = conversation_repair.MOVES[turn][a][b]
                if step[0] < float("inf"):
                    after[b] = min(after.get(b, (float("inf"), "")), (cost + step[0], edits + step[1]))
            ways = after
        ends = conversation_repair.INSERTED_AT_END
        expected = min((cost + 2 * ends[s], edits + "I" * ends[s]) for s, (cost, edits) in ways.items())
        assert conversation_repair.cheapest_edits(turns) == expected


def test_conversations_are_reported_and_rebuilt(spark):
    rows = [  # made-up chat turns
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"),
        (1, 5, "user", "And then"), (2, None, None, None), (2, 3, "user", " \n"), (3, 7, "assistant", "Yes. \n"),
        (4, 1, "tool", "é."), (4, 0, "", "x.")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    got = {r["conv_id"]: r for r in conversation_repair.repair_report(df).collect()}
    pick = lambda i: tuple(got[i])[1:8]
    assert pick(1) == (2, 0, 1, 1, 1, 3 + 3, "KKKDD")
    assert pick(2) == (0, 2, 0, 0, 1, 6, "DD")
    assert pick(3) == (0, 0, 0, 0, 0, 2, "IK")
    assert pick(4) == (0, 0, 0, 0, 1, 4, "RR")
    edits = conversation_repair.repair_conversations(df).orderBy("conv_id", "place").collect()
    for i in got:
        own = [r for r in edits if r["conv_id"] == i]
        assert "".join(r["edit"] for r in own) == got[i]["audit"]
        lines = "\n".join(f"{r['role']}:{r['text']}" for r in own if r["edit"] != "D")
        assert got[i]["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert conversation_repair.repair_report(df.limit(0)).count() == 0


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(7)
    x = np.rint(rng.standard_normal((300, 12)) * 50 @ rng.standard_normal((12, 12))) + 1_000_000
    x[:, 4] = 1_000_003
    x[:30] = x[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, "x"), (901, [1.0, None], "x"), (902, [float("nan")], "x"), (903, [], "x"), (904, [float("inf")], "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string").drop("whitened")
    model = whitening.fit_whitening(df.repartition(3), most=32)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert model.count == 300 and (model.sums == x.sum(0)).all() and len(model.variances) == 11
    assert np.allclose(model.variances, values[:0:-1], rtol=1e-9)
    assert np.allclose(np.abs((model.components * vectors.T[:0:-1]).sum(1)), 1, atol=1e-9)
    assert np.allclose(model.explained, values[:0:-1] / np.trace(covariance), rtol=1e-9)
    assert model.identity_error < 1e-9
    got = {r["vec_id"]: r["whitened"] for r in whitening.whiten(df, model).collect()}
    assert sorted(got) == list(range(300))
    whitened = np.array([got[i] for i in range(300)])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(11), atol=1e-8)


@pytest.mark.parametrize("x", [np.eye(6), np.vstack([np.eye(6), -np.eye(6)]), np.diag([5.0, 5, 5, 1, 0, 0])])
def test_repeated_and_missing_deviations(x):
    multiply = lambda c: (x.T @ (x @ c), float((x @ c) @ (x @ c)))
    values, vectors = whitening.bidiagonalise(multiply, 6)
    assert np.allclose(values, np.linalg.svd(x)[1], atol=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(6), atol=1e-9)
    assert np.allclose((vectors * values[:, None] ** 2).T @ vectors, x.T @ x, atol=1e-8)


def test_whitening_needs_variance(spark):
    kind = "vec_id long, embedding array<float>"
    assert whitening.fit_whitening(spark.createDataFrame([(1, None)], kind)) is None
    assert whitening.whiten(spark.createDataFrame([(1, None)], kind), None).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)
    model = whitening.fit_whitening(one)
    assert len(model.components) == 0
    assert [r["whitened"] for r in whitening.whiten(one, model).collect()] == [[], []]
