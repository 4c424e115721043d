"""Token ids of whole texts, with the ids of each word looked up once per worker."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

# str.split() also splits at these four, which tokenizers do not take for white space.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
_CHUNK = 2000
# Longest run of marks that is looked up apart from its word, which bounds how many there are.
_LONGEST_RUN = 3


def _ends_in_letter(stem: str) -> bool:
    """True if a word of letters still ends in one once the tokenizer has normalised it.

    Some letters end in a combining sign then, which may share a token with a mark after it.
    """
    if not stem.isalpha():
        return False
    return stem.isascii() or unicodedata.normalize("NFC", stem).lower()[-1].isalpha()


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and joins nothing across it.

    Such a tokenizer gives a text the ids of its words one after the other, so every
    distinct word is encoded once and then found in a table. Words that end in marks are put
    together from two entries and not kept themselves. Workers keep the table between jobs, so
    beyond ``most_words`` words (about 80 MB) the quarter learned last is dropped: common words
    turn up early. Special tokens written in a text count as such; none are added.
    """

    def __init__(self, definition: str, most_words: int = 400_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._words: dict[str, bytes] = {}
        self._most_words = most_words
        one, two = self._ids("don't"), self._ids("a1")
        if self._ids(" don't\n a1 ") != one + two:
            raise ValueError("the tokenizer keeps white space or joins tokens across it")
        self._ignores_case = self._ids("ABC xYz") == self._ids("abc xyz")
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._marks = "".join(set(string.punctuation).difference(*self._special))
        self._apart: dict[str, bool] = {}

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, text: str) -> str:
        """``text``, in lower case where that gives the same ids and so fewer distinct words."""
        if not self._ignores_case or not text.isascii():
            return text
        lowered = text.lower()
        return text if any(token.lower() in lowered for token in self._special) else lowered

    def _stands_apart(self, run: str) -> bool:
        """True if a run of marks never shares a token with the letters before it."""
        if run not in self._apart:
            parts = ["Abc", run, "ü", run]
            self._apart[run] = self._ids(f"Abc{run} ü{run}") == [i for part in parts for i in self._ids(part)]
        return self._apart[run]

    def _learn(self, words: list[str]) -> list[str]:
        """Enter ``words``; returns those that were put together from a stem and marks."""
        known, bare, marked = self._words, set(), []
        for word in words:
            stem = word.rstrip(self._marks)
            run = word[len(stem) :]
            if run and len(run) <= _LONGEST_RUN and _ends_in_letter(stem) and self._stands_apart(run):
                marked.append((word, stem, run))
                bare.update((stem, run))
            else:
                bare.add(word)
        self._encode_words([w for w in bare if w not in known])
        known.update([(word, known[stem] + known[run]) for word, stem, run in marked])
        return [word for word, *_ in marked]

    def _encode_words(self, words: list[str]) -> None:
        chunks = [words[i : i + _CHUNK] for i in range(0, len(words), _CHUNK)]
        encoded = self._tokenizer.encode_batch([" ".join(chunk) for chunk in chunks], add_special_tokens=False)
        for chunk, encoding in zip(chunks, encoded):
            ends = np.cumsum([len(word) + 1 for word in chunk])
            starts = np.array(next(zip(*encoding.offsets), ()), dtype=np.int64)
            cuts = np.searchsorted(starts, ends).tolist()
            ids = np.array(encoding.ids, dtype="<u4").tobytes()
            begin = 0
            for word, cut in zip(chunk, cuts):
                self._words[word] = ids[4 * begin : 4 * cut]
                begin = cut

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [None if _ODD_SPACE.search(text) else self._plain(text).split() for text in texts]
        if len(self._words) > self._most_words:
            self._words = dict(islice(self._words.items(), self._most_words * 3 // 4))
        new: set[str] = set()
        for words in split:
            new.update(words or ())
        marked = self._learn(list(new.difference(self._words)))
        encoded = [
            np.array(self._ids(text), dtype="<u4").tobytes() if words is None else b"".join(map(self._words.__getitem__, words))
            for text, words in zip(texts, split)
        ]
        for word in marked:
            del self._words[word]
        return encoded


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process and definition."""
    return WordTokenizer(definition)
