"""The queries over whole tables, against plain versions on a few made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from research_signals.llm import queries


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(30))
    out = {i: " ".join(rng.choice(words) for _ in range(rng.randrange(5, 80))) for i in range(0, 60, 3)}
    for i in (6, 12, 13, 40):  # the same passage in several texts, once with other white space
        out[i] = f"start{i} {passage if i != 13 else passage.replace(' ', chr(10) + ' ')}\tend{i}"
    out |= {70: out[6], 71: None, 72: "", 73: " \n ", 74: "Café  naïve , 東京 .\x1c x" * 9, 75: "a " * 40}
    return out


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, i % 2, "x") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, chunk int, keys string").write.parquet(f"{out}/documents.parquet")
    marks = [(i, i % 3 % 2, int(i % 4 == 0)) for i in texts]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_digest_of_texts_without_repeated_passages(spark, folder, texts):
    words = {i: [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w] for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at:at + 13]), i)
    got = {r["doc_id"]: r for r in queries.substring_dedup_digest(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < i for k in range(13)}
        kept = " ".join(w for at, w in enumerate(own) if at not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), len(gone)), i
        assert got[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest(), i
    assert got[70]["n_removed"] == got[70]["n_words"] > 0


def test_toxicity_is_learnt_without_the_held_out_documents(spark, folder, texts):
    got = {r["doc_id"]: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, r in got.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    turned = f"{folder}/turned"
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{turned}/documents.parquet")
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"
    labels.selectExpr("doc_id", "quality", f"if({held_out}, 1 - toxic, toxic) toxic").write.parquet(f"{turned}/labels.parquet")
    again = {r["doc_id"]: r["score"] for r in queries.toxicity_scores(spark, turned).collect()}
    assert again == pytest.approx({i: r["score"] for i, r in got.items()})


def test_record_files_tell_where_documents_begin(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r["doc_id"]: r for r in queries.token_record_files(spark, folder).collect()}
    assert got.keys() == texts.keys()
    start = 0
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids)), i
        assert got[i]["ids_crc32"] == zlib.crc32(ids.tobytes()), i
        start += len(ids)
