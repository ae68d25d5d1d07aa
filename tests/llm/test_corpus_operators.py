"""Every corpus operator against a brute-force version or an exact round trip, on small rows
made up for the test: nulls, empty texts, repeated rows, ties and extra columns included."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from research_signals.llm import (
    counting, domain_scoring, ngram_jaccard, packing, piece_counts, record_files, source_mix, substring_dedup,
    toxicity, vector_dedup, vector_search)
from research_signals.workspace import run_dir

ROWS = "doc_id long, text string, source string, chunk string, size string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "ou")]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = say(30), say(120)
    near = [base.replace(" ", "\n", i).upper() if i % 2 else base + f" extra{i}" for i in range(8)]
    shared = [f"{say(15)} {passage} {say(i)}" for i in range(12)]
    return [None, "", " \n", "one", "one", "two words", "a b c", *near, base, base, *shared, "a " * 60, "a " * 61,
            say(3000), *(say(n) for n in range(1, 30))]


@pytest.fixture(scope="module")
def documents(spark):
    texts = made_up_texts()
    return spark.createDataFrame([(i * 3, x, f"s{i % 3}" if i % 7 else None, "x", "y") for i, x in enumerate(texts)], ROWS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], ROWS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages_go_from_later_documents(documents, empty):
    texts, first = {r["doc_id"]: r["text"] for r in documents.collect()}, {}
    words = {i: (texts[i] or "").encode().split() for i in sorted(texts)}
    for i, own in words.items():
        for j in range(len(own) - 12):
            first.setdefault(tuple(own[j:j + 13]), i)
    got = by_id(substring_dedup.remove_repeated_passages(documents, 13))
    assert len(got) == len(texts)
    for i, own in words.items():
        gone = {k for j in range(len(own) - 12) if first[tuple(own[j:j + 13])] < i for k in range(j, j + 13)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), len(gone))
        assert (got[i]["text"] or "").encode().split() == [w for k, w in enumerate(own) if k not in gone]
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_share_a_component(documents, empty, size, percent):
    sets = {}
    for r in documents.collect():
        own = (r["text"] or "").encode().lower().split()
        k = min(size, len(own))
        sets[r["doc_id"]] = {tuple(own[j:j + k]) for j in range(len(own) - k + 1)} if own else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = by_id(ngram_jaccard.group_similar_documents(documents, size, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(sets[i]), component[i]) for i in sets}
    assert ngram_jaccard.group_similar_documents(empty).count() == 0


def test_mix_meets_its_targets(documents, empty):
    rows = source_mix.mix_sources(documents).collect()
    sizes = {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    wanted = source_mix.targets(dict(sorted(sizes.items(), key=lambda x: (x[0] is None, x[0]))), {
        s: w for s, w in zip([*sorted(s for s in sizes if s), None], (3, 1, 2, 3), strict=True)}, 1.5 * sum(sizes.values()), 2)
    for s in sizes:
        assert abs(sum(r["taken"] for r in rows if r["source"] == s) - wanted[s]) <= source_mix.BLOCK_WORDS
    assert source_mix.mix_sources(documents).exceptAll(source_mix.mix_sources(documents)).count() == 0
    mix = source_mix.mix_sources(documents)
    texts = source_mix.mixed_texts(documents, mix)
    assert texts.columns == documents.columns
    assert texts.agg(F.sum(source_mix.words_in(F.col("text")))).first()[0] == sum(r["taken"] for r in rows)
    assert source_mix.mix_sources(empty).count() == 0


def test_sources_of_many_short_texts_are_dealt_into_shards(documents, monkeypatch):
    assert source_mix.shards_for(0, 0) == 1 and source_mix.shards_for(0, 5 * source_mix.SHARD_ROWS) == 5
    whole = dict(source_mix.mix_sources(documents).groupBy("source").agg(F.sum("taken")).collect())
    monkeypatch.setattr(source_mix, "SHARD_ROWS", 3)
    rows = source_mix.mix_sources(documents).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in documents.collect())
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for s, taken in whole.items():  # a shard with an odd share of blocks gives up less than one block
        assert abs(sum(r["taken"] for r in rows if r["source"] == s) - taken) <= source_mix.BLOCK_WORDS * len(rows) / 3
    silent = documents.limit(4).withColumn("text", F.lit("")).unionByName(documents.limit(1).withColumn("text", F.lit(None)))
    assert [r["taken"] for r in source_mix.mix_sources(silent).collect()] == [0] * 5


def test_apportionment_is_that_of_the_highest_quotients():
    shares = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0}
    seats = dict.fromkeys(shares, 0)
    for _ in range(77):
        seats[max(shares, key=lambda k: shares[k] / (2 * seats[k] + 1))] += 1
    assert source_mix.apportion(shares, 77) == seats


def test_packed_pieces_hold_every_id_once(documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rows = Tokenizer.from_file(path), packing.pack_documents(documents, path, window=64).collect()
    for r in documents.collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for piece in sorted((p for p in rows if p["doc_id"] == r["doc_id"]), key=lambda p: p["start"]):
            assert piece["start"] == at and piece["doc_tokens"] == len(ids)
            assert piece["ids_crc32"] == zlib.crc32(ids[at:at + piece["length"]].tobytes())
            at += piece["length"]
        assert at == len(ids)
    ends = {}
    for p in sorted(rows, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 64 and sum(ends.values()) > 0.9 * 64 * len(ends)
    assert packing.pack_documents(empty, path).count() == 0


def test_record_files_give_back_the_ids(spark, documents):
    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), run_dir(spark, "records-test")
    record_files.write_records(documents, folder, path, keeps_spaces=False, end_id=1)
    tokenizer = Tokenizer.from_file(path)
    got = record_files.read_files(spark, folder, lambda _, ids: (ids.tolist(),), "ids array<long>").collect()
    assert {r["doc_id"]: r["ids"] for r in got} == {
        r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in documents.collect()}
    assert spark.read.parquet(f"{folder}/index").count() == len(got)
    record = bytearray(record_files.frame(7, np.array([1, 70000], np.uint32)) + b"\n")
    assert record_files.read_record(bytes(record))[1].tolist() == [1, 70000]
    record[15] ^= 1  # deliberately damaged
    with pytest.raises(ValueError):
        record_files.read_record(bytes(record))


def test_piece_counts_equal_a_unigram_tokenizer(documents):
    pieces = [("▁", -3.0), ("▁a", -2.0), ("a", -4.0), ("b", -4.0), ("ab", -8.0), ("bo", -5.0), ("▁ab", -6.0), ("u", -6.0),
              ("o", -5.0), ("e", -5.0), ("da", -7.0), ("▁d", -5.0)]
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    model.pre_tokenizer = pre_tokenizers.Metaspace()
    got = by_id(piece_counts.count_pieces(documents, pieces))
    for r in documents.collect():
        assert got[r["doc_id"]]["n_pieces"] == len(model.encode(r["text"] or "").ids)


def test_toxicity_of_unseen_texts(spark, empty):
    rng = random.Random(1)
    clean = lambda: [rng.choice("the of and in to is on at by it".split()) for _ in range(40)]
    rows = []
    for i in range(400):  # "vile" and "nasty" are the made-up insults
        words = clean()
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["vile", "vilest", "nasty", "nastier"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data, data.filter("doc_id < 300"))
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(data, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]) > 0.95
    blank = toxicity.fit_toxicity(empty, empty.withColumn("toxic", F.lit(1)))
    assert 0 <= blank.score(None) <= 1 and blank.score("any words") == blank.score("")


def test_domain_scores_favour_the_target(spark, documents, empty):
    rows = [(i, ("red green blue " if i % 2 else "one two three ") * 20) for i in range(60)]
    data = spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")
    got = by_id(domain_scoring.score_domain(data, data.filter("doc_id % 2 = 1 and doc_id < 30")))
    assert max(got[i]["difference"] for i in range(31, 60, 2)) < min(got[i]["difference"] for i in range(30, 60, 2))
    assert got[99]["difference"] is None
    assert domain_scoring.score_domain(empty, empty).count() == 0


def test_domain_losses_equal_counts_of_the_other_documents(documents):
    words = {r["doc_id"]: (r["text"] or "").encode().lower().split() for r in documents.collect()}
    wanted = {i for i in words if i % 2}
    vocabulary = len({w for own in words.values() for w in own})
    got = by_id(domain_scoring.score_domain(documents, documents.filter("doc_id % 2 = 1")))
    assert got.keys() == words.keys()
    single = {i: Counter(own) for i, own in words.items()}
    double = {i: Counter(zip(own, own[1:])) for i, own in words.items()}
    sums = {members: [sum((x[i] for i in words if i in wanted or members == "all"), Counter()) for x in (single, double)]
            for members in ("wanted", "all")}

    def expected_log(count, added, share):
        missing = (1 - share) ** count
        return np.log(added) if not count else missing * np.log(added) + (1 - missing) * np.log(
            share * count / (1 - missing) + added)

    for i, own in words.items():
        assert got[i]["n_words"] == len(own)
        size = {k: sums[k][0].total() - len(own) * (k == "all" or i in wanted) for k in sums}
        for column, members, share in (("target_loss", "wanted", 1), ("background_loss", "all", size["wanted"] / size["all"])):
            one, two = (x - y[i] if members == "all" or i in wanted else x for x, y in zip(sums[members], (single, double)))
            logs = [expected_log(one[w], 1, share) - np.log(share * size[members] + vocabulary) for w in own]
            logs[1:] = [expected_log(two[a, b], 20 * np.exp(p), share) - np.log(share * one[a] + 20)
                        for a, b, p in zip(own, own[1:], logs[1:])]
            assert got[i][column] == (pytest.approx(-np.mean(logs)) if own else None)


def test_domain_scores_rank_held_out_documents_like_members(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):  # made-up texts: a third are good, and each has words that no other has
        common = [f"{'good' if i % 3 == 0 else 'other'}{int(rng.paretovariate(0.7)) % 400}" for _ in range(60)]
        words = common + [f"shared{rng.randrange(50)}" for _ in range(20)] + [f"own{i}x{j}" for j in range(20)]
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
    rows.append((999, " ".join(f"new{j}" for j in range(80))))
    data = spark.createDataFrame(rows, "doc_id long, text string")
    got = {i: r["difference"] for i, r in by_id(domain_scoring.score_domain(data, data.filter("doc_id % 6 = 0"))).items()}
    members, held_out, others = ([got[i] for i in range(300) if test(i)] for test in (
        lambda i: i % 6 == 0, lambda i: i % 6 == 3, lambda i: i % 3))
    assert 0.3 < np.mean([a < b for a in members for b in held_out]) < 0.7
    assert max(held_out) < min(others)
    assert got[999] == pytest.approx(0, abs=1e-9)  # words that neither model knows tell nothing


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((300, 16))
    base[200:260] = base[0] + 0.03 * rng.standard_normal((60, 16))
    rows = [(i, x.tolist(), i % 2 if i < 200 else 1) for i, x in enumerate(base)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    return base, spark.createDataFrame([*rows, *((900 + i, x, 1) for i, x in enumerate(odd)), (990, rows[3][1], None)],
                                       "vec_id long, embedding array<double>, label int")


def test_vector_search_finds_the_nearest(vectors):
    base, table = vectors
    table = table.filter("label is not null")
    got = vector_search.nearest_by_inner_product(table, table.filter("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for q in range(0, 300, 20):
        scores = base @ base[q]
        scores[q] = -np.inf
        own = [r for r in got if r["query_id"] == q]
        assert [r["rank"] for r in own] == list(range(1, 11))
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 150


def test_similarity_must_be_over_half(documents):
    for percent in (0, 50, 101):
        with pytest.raises(ValueError):
            ngram_jaccard.group_similar_documents(documents, percent=percent)


def test_collisions_are_counted_per_window():
    rng = np.random.default_rng(4)
    rows, queries = rng.standard_normal((300, 5)), rng.standard_normal((7, 5))
    rows[:40] = rows[0]  # ties in every array
    index = vector_search.CollisionIndex(rows)
    plain = (np.abs(rows[None] - queries[:, None]) <= 0.6).sum(2)
    assert index.collisions(queries, 0.6).tolist() == plain.tolist()
    found = index.candidates(queries, 30, np.array([0.6, 2.0]), 3)
    for own, counts, wide in zip(found, plain, (np.abs(rows[None] - queries[:, None]) <= 2.0).sum(2), strict=True):
        enough = [np.flatnonzero(c >= 3).tolist() for c in (counts, wide)] + [list(range(300))]
        assert own.tolist() == next(x for x in enough if len(x) >= 30 or len(x) == 300)


def test_vector_search_of_few_and_odd_rows(vectors):
    _, table = vectors
    few = table.filter("vec_id < 4 or vec_id >= 900").withColumn("score", F.lit("own")).withColumn("shard", F.lit(1))
    got = vector_search.nearest_by_inner_product(few, few.filter("vec_id in (0, 903)"), k=10).collect()
    # 990 repeats 3: a tie, which the smaller id wins
    assert {r["vec_id"] for r in got} == {1, 2, 3, 990} and {r["query_id"] for r in got} == {0}
    ranks = {r["vec_id"]: r["rank"] for r in got}
    assert ranks[990] == ranks[3] + 1
    assert vector_search.nearest_by_inner_product(few.limit(0), few.limit(0)).count() == 0
    assert vector_dedup.group_near_vectors(few.limit(0)).count() == 0


def test_near_vectors_share_a_component(vectors):
    base, table = vectors
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    label = np.array([i % 2 if i < 200 else 1 for i in range(300)])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    component = vector_dedup.smallest_reached(linked, np.arange(300))
    got = {r["vec_id"]: r for r in vector_dedup.group_near_vectors(table).collect()}
    assert len(got) == 306
    assert [got[i]["n_links"] for i in range(300)] == linked.sum(1).tolist()
    assert [got[i]["component_id"] for i in range(300)] == component.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in got if i >= 900)


def test_used_slots_are_those_counted(spark):
    rows = spark.range(0, 900, 1, 3)
    found = lambda batch: (batch["id"].to_numpy() * 7919) % (1 << 18)
    counts = counting.count_slots(rows, 1 << 18, found)
    assert counts.sum() == 900 and set(np.flatnonzero(counts)) == {i * 7919 % (1 << 18) for i in range(900)}
    assert (np.unpackbits(counting.used_slots(rows, 1 << 18, found)) == (counts > 0)).all()
    assert not counting.used_slots(rows.limit(0), 1 << 18, found).any()
