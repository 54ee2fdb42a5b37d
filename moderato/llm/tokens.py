"""Tokenizing whole texts inside tasks, with a cache of encoded words in every worker."""

from __future__ import annotations

import array
import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

CACHED_WORDS = 500_000
SLICE_CHARS = 8_000_000
# How byte-level tokenizers split a text if their file names no pattern of its own.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space that belongs to a longer run of white space instead of the word after it.
_SPACE_IN_RUN = re.compile(r"\s (?:\s|\Z)")
# Byte-level vocabularies write printable Latin-1 characters as themselves, other bytes from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
_SPACE_NAME = chr(_BYTE_NAMES[0x20])
_MARKS = "".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum())


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, read once on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordEncoder(dict):
    """Token ids of texts as little-endian bytes, remembering how each word is encoded.

    Byte-level tokenizers merge nothing across the end of a word, so a text's ids are those of
    its words with the space before each. The tokenizer's model is asked for new words only.
    """

    def __init__(self, tokenizer_json: str, width: int, cached_words: int = CACHED_WORDS):
        super().__init__()
        self._most = cached_words
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        if self._tokenizer.get_vocab_size() > 1 << 8 * width:
            raise ValueError(f"ids of this tokenizer need more than {width} bytes")
        self._type = {2: "H", 4: "I"}[width]
        spec = json.loads(tokenizer_json)
        self._special = [token["content"] for token in spec["added_tokens"]]
        if any(token["normalized"] for token in spec["added_tokens"]):
            raise ValueError("added tokens must be matched before texts are normalized")
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        split = [s for s in steps if s["type"] == "Split"]
        if steps[-1]["type"] != "ByteLevel" or len(steps) != 1 + len(split):
            raise ValueError("only byte-level tokenizers are supported")
        # A pattern of its own finds the pieces to keep, and white space is in none of them.
        self._pieces = regex.compile(split[0]["pattern"]["Regex"] if split else _BYTE_LEVEL).findall
        self._space = "" if split else " "
        self._older: dict[str, bytes] = {}
        self._marks = functools.lru_cache(10_000)(lambda marks: self._ids([marks]))
        self._normalizer, self._model = self._tokenizer.normalizer, self._tokenizer.model

    def _ids(self, pieces: list[str]) -> bytes:
        tokenize = self._model.tokenize
        names = [p.replace(" ", _SPACE_NAME) if p.isascii() and p.isprintable()
                 else p.encode().decode("latin-1").translate(_BYTE_NAMES) for p in pieces]
        return array.array(self._type, [t.id for name in names for t in tokenize(name)]).tobytes()

    def _encode(self, text: str) -> bytes:
        return self._ids(self._pieces(self._normalizer.normalize_str(text) if self._normalizer else text))

    def __missing__(self, word: str) -> bytes:
        if data := self._older.get(word):
            self[word] = data
            return data
        # Most words are letters, perhaps with marks after them: each is a piece of its own.
        letters = word.rstrip(_MARKS)
        if not letters.isalpha() or self._normalizer and not letters.isascii():
            data = self._encode(self._space + word)
        elif letters != word:
            data = self[letters] + self._marks(word[len(letters):])
        else:
            data = self._ids([self._space + (word.lower() if self._normalizer else word)])
        self[word] = data
        return data

    def _is_whole(self, text: str) -> bool:
        """True for a text that can't be encoded word by word."""
        return any(name in text for name in self._special) or bool(self._space and _SPACE_IN_RUN.search(text))

    def _encode_whole(self, text: str) -> bytes:
        if any(name in text for name in self._special):  # the tokenizer finds its added tokens itself
            return array.array(self._type, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return self._encode(text)

    def encode(self, texts: list[str | None], end: bytes = b"") -> pa.BinaryArray:
        """Ids of each text with ``end`` after them; null counts as empty.

        Each distinct word of the texts is looked up once, then the words' ids are put together.
        """
        if len(self) > self._most:  # words met since the last time stay known
            self._older = dict(self)
            self.clear()
        texts = [t or "" for t in texts]
        whole = [self._is_whole(t) for t in texts]
        lists = pc.split_pattern(pa.array(["" if w else t for t, w in zip(texts, whole)], pa.large_string()), " ")
        words = lists.flatten().dictionary_encode()
        first = lists.offsets.to_numpy()  # no space stands before a text's first word
        heads = lists.flatten().take(pa.array(first[:-1])).to_pylist()
        heads = [self._encode_whole(t) if w else self._encode(head) for t, w, head in zip(texts, whole, heads)]
        known = list(map(self.__getitem__, words.dictionary.to_pylist()))
        pieces = words.indices.to_numpy().astype(np.int64)
        pieces[first[:-1]] = len(known) + np.arange(len(texts))
        pieces = np.insert(pieces, first[1:], len(known) + len(texts))
        data = pa.array([*known, *heads, end], pa.large_binary()).take(pa.array(pieces))
        ends = np.frombuffer(data.buffers()[1], np.int64, len(data) + 1)[first + np.arange(len(first))]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), data.buffers()[2]])


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str, width: int, cached_words: int = CACHED_WORDS) -> WordEncoder:
    """One encoder of ids of ``width`` bytes per worker process, kept from task to task."""
    return WordEncoder(tokenizer_json, width, cached_words)


def text_slices(texts: list[str | bytes | None], most: int = SLICE_CHARS) -> Iterator[slice]:
    """Split a batch so that no slice holds more than ``most`` characters, unless in one text."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > most:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield slice(start, len(texts))
