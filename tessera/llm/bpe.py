"""Byte-pair encoding and decoding with an existing vocabulary.

The encoding of a word's beginning does not depend on what follows, except
for its last token, so it is enough to know the last token of every prefix.
The distinct words of a batch form a trie; walking it depth first computes
each shared prefix once.  Sorted words come in just that order, and the path
from the root is what a word has in common with the one before.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import zip_longest
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.texts import map_texts

VOCABULARY = "word_bpe_49k.json"
_CACHED_WORDS = 100_000
_CACHED_PAIRS = 100_000
_TEXT_CHUNK = 1_000_000
_LONG_WORD = 300


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where Latin-1
    has a visible character, else the next one from code point 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class WordTokenizer:
    """Encodes words by last tokens of their prefixes.

    ``spec`` is the text of a tokenizer file with a byte-level BPE model
    whose words end in a suffix.  Texts are composed (NFC), white space is
    dropped and letters are put in lower case, as such files ask for.
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.made = {a + b: (i, a, b) for (a, b), i in self.ranks.items()}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.longest = max(len(t.removesuffix(self.end)) for t in self.ids)
        named = {i: t for t, i in (self.ids | self.special).items()}
        self.tokens = [named.get(i, "") for i in range(max(named) + 1)]
        split = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = dict(enumerate(_byte_letters()))
        self.whole: dict[str, bool] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _is_whole(self, token: str) -> bool:
        """Whether merging the letters of ``token``, the best-ranked pair
        first, gives just this token."""
        body = token.removesuffix(self.end)
        symbols = [*body[:-1], token[len(body) - 1 :]]
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                return False
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return True

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbours come out of merging as they are.

        Looks back in time: take apart whichever token was made last, and
        see whether the parts at the border would have merged before that.
        Of equal pairs the left one merges first."""
        before, single = len(self.ranks), (-1, "", "")
        while self.ranks.get((left, right), len(self.ranks)) >= before:
            a, b = self.made.get(left, single), self.made.get(right, single)
            if a[0] < 0 and b[0] < 0:
                return True
            if a[0] > b[0]:
                before, left = a[0], a[2]
            else:
                before, right = b[0] + 1, b[1]
        return False

    def _last_token(self, word: str, n: int, last: list[str | None], end: str = "") -> str:
        """The last token of the first ``n`` letters; ``last`` holds those of
        shorter prefixes and is filled where they are needed."""
        for size in range(min(n, self.longest), 0, -1):
            token = word[n - size : n] + end
            if token in self.ids:
                whole = self.whole.get(token)
                if whole is None:
                    whole = self.whole[token] = self._is_whole(token)
                if not whole:
                    continue
                if size == n:
                    return token
                before = last[n - size]
                if before is None:
                    before = last[n - size] = self._last_token(word, n - size, last)
                apart = self.pairs.get((before, token))
                if apart is None:
                    apart = self.pairs[before, token] = self._stay_apart(before, token)
                if apart:
                    return token
        raise ValueError(f"the vocabulary lacks {word[n - 1]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[str]]:
        """The tokens of each word, given in byte letters."""
        found: dict[str, list[str]] = {}
        path, last = "", [""]
        if len(self.pairs) > _CACHED_PAIRS:
            self.pairs.clear()
        for word in sorted(words):
            shared, most = 0, min(len(path), len(word)) - 1
            while shared < most and path[shared] == word[shared]:
                shared += 1
            last[shared + 1 :] = [None] * (len(word) - shared - 1)
            if len(word) > _LONG_WORD:  # in order, as each search would otherwise go back to the start
                for n in range(shared + 1, len(word)):
                    last[n] = self._last_token(word, n, last)
            tokens = [self._last_token(word, len(word), last, self.end)]
            n = len(word) - len(tokens[0].removesuffix(self.end))
            while n:
                tokens.append(last[n] or self._last_token(word, n, last))
                n -= len(tokens[-1])
            found[word] = tokens[::-1]
            path = word
        return found

    def _learn(self, words: set[str]) -> None:
        """Have all ``words`` in the cache.  When it is full, its words become
        the older half, from which those that still occur come back; so
        frequent words stay and rare ones go."""
        new = words - self.words.keys()
        if len(self.words) + len(new) > _CACHED_WORDS:
            self.words, self.older = {w: self.words[w] for w in words - new}, self.words
        back = new & self.older.keys()
        self.words.update((w, self.older[w]) for w in back)
        new -= back
        spelled = {w: w.encode("utf-8", "replace").decode("latin-1").translate(self.letters) for w in new}
        tokens = self.encode_words(set(spelled.values()))
        self.words.update((w, struct.pack(f"<{len(t)}I", *map(self.ids.__getitem__, t))) for w, s in spelled.items() for t in [tokens[s]])

    def _split(self, text: str) -> list[str]:
        # one letter at a time, a capital sigma has one lower-case form
        return self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        parts = [self.specials.split(x) if self.specials else [x] for x in texts]  # every second one is a special token
        words = [[self._split(x) for x in p[::2]] for p in parts]
        self._learn({w for p in words for x in p for w in x})
        known = self.words.__getitem__
        return [
            b"".join(
                b"".join(map(known, x)) + (self.special[s].to_bytes(4, "little") if s else b"")
                for x, s in zip_longest(w, p[1::2])
            )
            for w, p in zip(words, parts)
        ]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, separated by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _tokenizer(spec: str) -> WordTokenizer:
    """Kept by a worker from task to task, with the words it has learned."""
    return WordTokenizer(spec)


def tokenizer_file(folder: str | None = None) -> str:
    """The text of the vocabulary file in ``folder`` (default: the folder
    that the environment variable TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text("utf-8")


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= _TEXT_CHUNK:
            yield held
            held, size = [], 0
    yield held


def encode_documents(docs: DataFrame, spec: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Each document's token ids and the text they decode to.

    ``spec`` is the text of the tokenizer file.  Returns the ``keep``
    columns, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, one row per input row.  Null counts as empty; a text without
    words has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(texts: pa.Array) -> list[pa.Array]:
        tokenizer = _tokenizer(shared.value)
        ids = [x for part in _chunks(texts) for x in tokenizer.encode(part)]
        return [pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())]

    return map_texts(docs, keep, "ids binary, decoded string", encode)
