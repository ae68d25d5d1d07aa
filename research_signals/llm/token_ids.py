"""Token ids of texts by a tokenizer file of the `tokenizers` library.

Tokenizers split a text at white space before anything else, so each distinct word of some
texts is encoded only once. Words go to the library joined, as making a result for each of
them takes longer than encoding it; how many bytes a token stands for tells where one ends.
Words are told apart by 64-bit keys. A WordTokenizer remembers the words it has met, up to a
fixed size, and a Python worker keeps the last one for its next tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from research_signals.llm.words import byte_keys, word_spans

STEP_BYTES = 2_000_000  # encoded at a time, within some 70 MB of memory
REMEMBERED = 5_000_000  # words and ids, some 50 MB
JOINED_WORDS = 1000
_OTHER_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_SPACES = b" \t\n\v\f\r"
# a to z and ß to ÿ, which no normal form changes, and the bytes that only they have in UTF-8
_LETTERS = [chr(i) for i in (*range(97, 123), *range(0xDF, 0xF7), *range(0xF8, 0x100))]
_LETTER_BYTES = bytes(sorted(set("".join(_LETTERS).encode())))


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distinct numbers of both, rising."""
    both = np.sort(np.concatenate([a, b]))
    return both[np.diff(both, prepend=-1) > 0]


def _for_letters(tokenizer: Tokenizer) -> Tokenizer | None:
    """The same vocabulary for words of _LETTERS with one space between them, without the
    patterns that take apart any text; None if `tokenizer` doesn't leave such words whole."""
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    probe = " ".join([*_LETTERS, "".join(_LETTERS), "don t we re i ve he ll"])
    normal = probe if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str(probe)
    if normal != probe or tokenizer.pre_tokenizer is None or [
            x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)] != [
            x for x, _ in plain.pre_tokenizer.pre_tokenize_str(probe)]:
        return None
    return plain


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    """The ids of one text. The library's results hold some 100 bytes a token, so that many
    texts at once take far more memory, and longer, than one after the other."""
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


class WordTokenizer:
    """`keeps_spaces` says whether white space is part of the tokens (byte-level vocabularies)
    or is dropped (vocabularies that mark the ends of words)."""

    def __init__(self, path: str, keeps_spaces: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_spaces = keeps_spaces
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values(), default=-1) + 1, np.int64)
        for token, number in vocabulary.items():
            self.bytes_of[number] = len(token.removesuffix("</w>"))
        # What the tokenizer does to every text makes more words alike, if it is done first
        plain, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lowers = plain is not None and plain.normalize_str("AZ") == "az"
        self.for_letters = None if keeps_spaces else _for_letters(self.tokenizer)
        self.parts_signs = parts is not None and len(parts.pre_tokenize_str("az,")) == 2
        self._forget()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Unsigned 32-bit ids of each text, without special tokens; none for a null text."""
        return list(self.encode_each(texts))

    def encode_each(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The same one by one, for callers that don't keep them. About STEP_BYTES characters
        are encoded at a time, in even parts."""
        total = sum(len(text or "") for text in texts)
        enough = max(1, total / max(1, round(total / STEP_BYTES)))
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= enough:
                yield from self._step(waiting)
                waiting, size = [], 0
        if waiting:
            yield from self._step(waiting)

    def _step(self, texts: list[str]) -> list[np.ndarray]:
        whole = {}
        for i, text in enumerate(texts):
            if not text.isascii() and _OTHER_SPACE.search(text):
                if self.keeps_spaces:  # runs of both kinds of white space don't come apart
                    whole[i], texts[i] = text, ""
                else:
                    texts[i] = _OTHER_SPACE.sub(" ", text)
        encoded = [text.encode() for text in texts]
        data, last = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
        data = data.lower() if self.lowers else data
        starts, ends = self._words(data, last)
        keys, first, word = np.unique(byte_keys(data, starts, ends), return_index=True, return_inverse=True)
        place = self._places(keys, data, starts[first], ends[first])[word]
        sizes = self.sizes[place]
        after = np.concatenate([[0], np.cumsum(sizes)])
        found = self.ids[np.repeat(self.begins[place] - after[:-1], sizes) + np.arange(after[-1])]
        out = np.split(found, after[np.searchsorted(starts, last[1:-1])])[:len(texts)]
        for i, text in whole.items():
            out[i] = _ids(self.tokenizer, text)
        return out

    def _forget(self) -> None:
        """Start without known words: their keys, rising, and where in `ids` theirs are."""
        self.keys, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.begins, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def _places(self, keys: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The places of words among the known ones; those not met before are encoded. `keys`
        are distinct and rise."""
        if len(self.keys) + len(self.ids) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.searchsorted(self.keys, keys, "right") == at
        ids, begins = self._distinct([data[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.begins = np.insert(self.begins, at[new], begins[:-1] + len(self.ids))
        self.sizes = np.insert(self.sizes, at[new], np.diff(begins))
        self.ids = np.concatenate([self.ids, ids])
        return at + np.cumsum(new) - new

    def _words(self, data: bytes, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of texts laid end to end begin and end. If white space counts, a
        word has all of it that stands before, and what ends a text is a word as well."""
        starts, ends = word_spans(data)
        inner = last[1:-1]
        cut = np.searchsorted(starts, inner, "left")  # words that run across the end of a text
        across = inner[(cut > 0) & (ends[np.maximum(cut - 1, 0)] > inner)] if len(starts) else inner[:0]
        starts, ends = _merged(starts, across), _merged(ends, across)
        if self.parts_signs:  # a comma or full stop after a letter from a to z is a word
            values = np.frombuffer(data, np.uint8)
            final = ends[ends - starts > 1] - 1
            before = values[final - 1] | 32
            final = final[((values[final] == 44) | (values[final] == 46)) & (before >= 97) & (before <= 122)]
            starts, ends = _merged(starts, final), _merged(ends, final)
        if not self.keeps_spaces:
            return starts, ends
        edges = _merged(ends, last)
        return edges[:-1], edges[1:]

    def _distinct(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where those of each begin."""
        if self.keeps_spaces:
            alone = [i for i, w in enumerate(words) if w[0] not in _SPACES or w[-1] in _SPACES]
        else:
            alone = []
        apart = set(alone)
        joined = [i for i in range(len(words)) if i not in apart]
        letters = [] if self.for_letters is None else [i for i in joined if not words[i].translate(None, _LETTER_BYTES)]
        apart = set(letters)
        found, counts, order = [np.empty(0, np.uint32)], np.zeros(len(words), np.int64), []
        between = b"" if self.keeps_spaces else b" "
        for tokenizer, group in ((self.for_letters, letters), (self.tokenizer, [i for i in joined if i not in apart])):
            for start in range(0, len(group), JOINED_WORDS):
                part = group[start:start + JOINED_WORDS]
                own = [words[i] for i in part]
                text = between.join(own).decode()
                ids = _ids(tokenizer, text)
                sizes = np.array([len(w) for w in own]) if group is letters else self._sizes(text, own)
                ends = np.cumsum(self.bytes_of[ids])
                at = np.searchsorted(ends, np.cumsum(sizes)) + 1
                if len(sizes) != len(part) or not len(ids) or at[-1] != len(ids) or (ends[at - 1] != np.cumsum(sizes)).any():
                    alone += part  # a token stands for more or fewer bytes than it shows
                    continue
                found.append(ids)
                counts[part] = np.diff(at, prepend=0)
                order += part
        for i in alone:
            found.append(_ids(self.tokenizer, words[i].decode()))
            counts[i] = len(found[-1])
            order.append(i)
        ids, order = np.concatenate(found), np.array(order, np.int64)
        begins = np.zeros(len(words) + 1, np.int64)
        begins[1:] = np.cumsum(counts)
        after = np.cumsum(counts[order])
        place = np.repeat(begins[order] - after + counts[order], counts[order]) + np.arange(len(ids))
        sorted_ids = np.empty_like(ids)
        sorted_ids[place] = ids
        return sorted_ids, begins

    def _sizes(self, text: str, words: list[bytes]) -> np.ndarray:
        """Bytes of each joined word as the tokenizer's own normaliser leaves it."""
        if text.isascii() or self.tokenizer.normalizer is None:
            return np.array([len(w) for w in words])
        return np.array([len(w) for w in self.tokenizer.normalizer.normalize_str(text).encode().split(b" ")])


def word_tokenizer(path: str, keeps_spaces: bool) -> WordTokenizer:
    """The WordTokenizer of a file, loaded again only if the file has changed."""
    return _loaded(path, keeps_spaces, os.stat(path).st_mtime_ns)


@lru_cache(maxsize=1)
def _loaded(path: str, keeps_spaces: bool, changed: int) -> WordTokenizer:
    return WordTokenizer(path, keeps_spaces)
