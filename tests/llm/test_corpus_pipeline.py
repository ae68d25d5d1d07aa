"""Every stage of the corpus pipeline on documents made up for the test."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    words = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "ou")]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, texts = say(60), [None, "", "  "]
    texts += [say(80) for _ in range(90)]
    texts += [f"{say(20)} {rng.choice(['vile', 'nasty'])} {rng.choice(['vile', 'nasty'])} {say(20)}" for _ in range(60)]
    texts += [texts[5], texts[6] + " more", f"{say(70)} {passage} {say(9)}", f"{say(70)} {passage} {say(30)}"]
    rows = [(i, x, "xx", f"s{i % 3}" if i % 10 else None, len(x or ""), i) for i, x in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("run-tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxic int").write.parquet(
        f"{path}/documents.parquet")
    labels = [(i, 1, int(93 <= i < 153)) for i in range(3, 153) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = pipeline.drop_toxic(spark, docs, folder).checkpoint()
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == set(texts) - set(range(93, 153))
    single = pipeline.keep_one_of_each_group(spark, clean, folder).checkpoint()
    assert {r["doc_id"] for r in single.collect()} == {*range(93), 155, 156}
    cut = pipeline.cut_repeated_passages(spark, single, folder).checkpoint()
    after = {r["doc_id"]: r for r in cut.collect()}
    assert cut.columns == docs.columns and len(after) == 95
    assert {i for i in after if after[i]["text"] != texts[i]} == {156}
    assert len(after[156]["text"].split()) == 100 and after[156]["n_chars"] == len(after[156]["text"])
    mixed = pipeline.mix_by_source(spark, cut, folder).checkpoint()
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken[r["doc_id"]] += len((r["text"] or "").split())
    sizes = {i: len((r["text"] or "").split()) for i, r in after.items()}
    assert all(taken[i] <= 2 * sizes[i] for i in taken)
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) <= 0.01 * sum(sizes.values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_the_whole_pipeline_packs_sequences(spark, folder):
    used = Counter()
    for r in pipeline.run(spark, folder).collect():
        used[r["sequence_id"]] += r["length"]
    assert used and max(used.values()) <= 1024
