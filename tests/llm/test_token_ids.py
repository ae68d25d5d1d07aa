"""Token ids of joined words equal those of whole texts. All texts are made up for the test."""

import os
import random

import pytest
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from research_signals.llm import token_ids


def tokenizer(keeps_spaces):
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    ending = "" if keeps_spaces else "</w>"
    tokens = letters + [c + ending for c in letters if ending] + ["on", "on" + ending, "Ġo", "is" + ending]
    pairs = [("o", "n"), ("o", "n" + ending), ("Ġ", "o"), ("i", "s" + ending)]
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(tokens))}
    merges = [p for p in dict.fromkeys(pairs) if p[0] + p[1] in vocabulary]
    out = Tokenizer(models.BPE(vocabulary, merges, **({"end_of_word_suffix": ending} if ending else {})))
    if keeps_spaces:
        out.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    else:
        out.normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Replace(Regex(r"\s+"), " "), normalizers.Lowercase()])
        out.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(r"'s|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    out.add_special_tokens(["<end>"])
    return out


@pytest.mark.parametrize("keeps_spaces", [True, False])
def test_ids_equal_those_of_whole_texts(tmp_path, monkeypatch, keeps_spaces):
    monkeypatch.setattr(token_ids, "STEP_BYTES", 300)
    monkeypatch.setattr(token_ids, "JOINED_WORDS", 5)
    plain = tokenizer(keeps_spaces)
    plain.save(str(tmp_path / "made_up.json"))
    rng = random.Random(5)
    parts = ["on", "is", "On", " ", " ", "\n", "\t", "é", "É", " ", "　", "'s", "7", "?!", "日", "\x1c", "<end>", "\0"]
    texts = [None, "", " ", "\n \n", "on  is\n\non ", "onis" * 400, *(
        "".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(800))]
    words = token_ids.WordTokenizer(str(tmp_path / "made_up.json"), keeps_spaces)
    got = words.encode(list(texts))
    assert [x.tolist() for x in got] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert words.encode([]) == []


def test_words_of_many_texts_are_encoded_once(tmp_path):
    tokenizer(True).save(str(tmp_path / "made_up.json"))
    words, asked = token_ids.WordTokenizer(str(tmp_path / "made_up.json"), True), []
    distinct = words._distinct
    words._distinct = lambda found: asked.extend(found) or distinct(found)
    got = words.encode([" on is" * 1000] * 900)
    assert len(got) == 900 and len(asked) == len(set(asked)) == 2


def test_ids_come_before_later_texts_are_encoded(tmp_path, monkeypatch):
    monkeypatch.setattr(token_ids, "STEP_BYTES", 10)
    tokenizer(True).save(str(tmp_path / "made_up.json"))
    words, steps = token_ids.WordTokenizer(str(tmp_path / "made_up.json"), True), []
    step = words._step
    words._step = lambda texts: steps.append(len(texts)) or step(texts)
    found = words.encode_each(["on is on is"] * 50)
    assert len(next(found)) and steps == [1]
    assert len(list(found)) == 49 and sum(steps) == 50


@pytest.mark.parametrize("keeps_spaces", [True, False])
def test_words_of_earlier_calls_and_before_commas_are_known(tmp_path, monkeypatch, keeps_spaces):
    plain = tokenizer(keeps_spaces)
    plain.save(str(tmp_path / "made_up.json"))
    words, asked = token_ids.WordTokenizer(str(tmp_path / "made_up.json"), keeps_spaces), []
    distinct = words._distinct
    words._distinct = lambda found: asked.extend(found) or distinct(found)
    texts = [" on is,", " is on, on. is", " son on is. son,"]
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [words.encode([t])[0].tolist() for t in texts] == expected
    assert sorted(x.strip() for x in asked) == [b",", b".", b"is", b"on", b"son"]
    monkeypatch.setattr(token_ids, "REMEMBERED", 3)  # all is forgotten before each text
    assert [words.encode([t])[0].tolist() for t in texts] == expected


def test_a_file_is_loaded_once_until_it_changes(tmp_path):
    path = str(tmp_path / "made_up.json")
    tokenizer(True).save(path)
    first = token_ids.word_tokenizer(path, True)
    assert token_ids.word_tokenizer(path, True) is first
    assert token_ids.word_tokenizer(path, False) is not first
    first = token_ids.word_tokenizer(path, True)
    os.utime(path, ns=(1, 1))
    assert token_ids.word_tokenizer(path, True) is not first
