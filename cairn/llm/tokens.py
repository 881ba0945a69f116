"""Token ids of whole texts, inside Spark's Python workers."""

from __future__ import annotations

import functools
import os
import re
import string
from array import array
from collections.abc import Callable

#: A run of white space with the word after it.  Byte-level BPE never joins
#: characters across the start of such a run, so texts can be encoded run by run.
#: (\x1c-\x1f count as white space in Python but not for the tokenizer.)
_UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Byte-level vocabularies write a byte as the Latin-1 character of its value if that is
#: printable, and the others in order as the characters from 256 on.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}
#: Words remembered per worker, in each of two generations.
_REMEMBERED = 600_000
#: Words longer than this are encoded anew each time.
_LONGEST = 60


class _UnevenSpaces(Exception):
    """The text holds runs of white space that splitting at single spaces would cut."""


class _Words(dict):
    """Ids of words as split at spaces: " word" for each, or "\\nword" at a line's start."""

    def __init__(self, encode: Callable[[str], bytes], encode_letters: Callable[[str], bytes], older: dict[str, bytes]):
        super().__init__()
        self.encode, self.encode_letters, self.older = encode, encode_letters, older
        self.marks: dict[str, bytes] = {}  # ids of the marks behind words

    def __missing__(self, word: str) -> bytes:
        if (ids := self.older.get(word)) is None:
            ids = self.encode_letters(word) if word.isalpha() else self._mixed(word)
        if len(word) <= _LONGEST:
            self[word] = ids
        return ids

    def _mixed(self, word: str) -> bytes:
        start = word[1:2] if word[:1] == "\n" else word[:1]
        if not start or start.isspace():
            raise _UnevenSpaces
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha():
            return self.encode(word if word[0] == "\n" else f" {word}")
        marks = word[len(letters) :]  # never joined with letters
        if marks not in self.marks:
            self.marks[marks] = self.encode(marks)
        return self[letters] + self.marks[marks]


class Encoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    Words repeat, so the ids of each word are remembered and only new words go
    through the tokenizer.  Ids come as little-endian unsigned 32-bit bytes.
    A text with the name of a special token goes through the tokenizer whole, which
    gives that name the token's own id.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._names = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._tokenize = self._tokenizer.model.tokenize
        self._plain = self._tokenizer.normalizer is None
        self._words = _Words(self._ids, self._letter_ids, {})

    def _ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letter_ids(self, word: str) -> bytes:
        """Ids of a space and a word of letters, which the tokenizer wouldn't split."""
        if not word.isascii():
            if not self._plain:
                return self._ids(f" {word}")
            word = word.encode().decode("latin-1").translate(_BYTE_NAMES)
        return array("I", [token.id for token in self._tokenize(f"Ġ{word}")]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for a missing or empty one."""
        if not text:
            return b""
        if any(name in text for name in self._names):
            return self._ids(text)
        if len(self._words) > _REMEMBERED:
            self._words = _Words(self._ids, self._letter_ids, dict(self._words))
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            return (self._ids(first) if first else b"") + b"".join(map(self._words.__getitem__, words))
        except _UnevenSpaces:
            found = self._tokenizer.encode_batch_fast(_UNIT.findall(text), add_special_tokens=False)
            return array("I", [i for unit in found for i in unit.ids]).tobytes()


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once per process."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
