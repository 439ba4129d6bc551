"""Encode text as token ids packed into little-endian unsigned 32-bit integers."""

import re
import string
import struct
from functools import cached_property
from pathlib import Path

from tokenizers import Tokenizer

ID_BYTES = 4
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 64
PLAIN_LETTERS = string.ascii_letters + "".join(
    c for c in map(chr, range(192, 256)) if c.isalpha()
)
PLAIN_WORD = re.compile(f"[{PLAIN_LETTERS}]+")
PUNCTUATION = b".,;:!?"
PROBE_TEXT = (
    f" The\tcat's {PLAIN_LETTERS} sat,\n\nthen  (in 2024) Left... Why?! ".encode()
)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes text with a ``tokenizers`` file that is read on the driver and sent to executors.

    No special tokens are added. Use ``by_word`` with tokenizers that drop whitespace and never merge
    letters with punctuation. It caches each distinct word's encoding per task, which produces the
    same ids several times faster.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        if by_word:
            encoder = _WordIds(Tokenizer.from_str(self._definition))
            if encoder.by_word(PROBE_TEXT) != encoder.at_once(PROBE_TEXT):
                raise ValueError(
                    f"The tokenizer {path} does not encode each word on its own"
                )

    def encode(self, text: bytes) -> bytes:
        return self._words.by_word(text) if self._by_word else self._words.at_once(text)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_words"}

    @cached_property
    def _words(self) -> "_WordIds":
        return _WordIds(Tokenizer.from_str(self._definition))


class _WordIds(dict):
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._prepared(letter) for letter in PLAIN_LETTERS
        }

    def at_once(self, text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        return pack_ids(self._tokenizer.encode(decoded, add_special_tokens=False).ids)

    def by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(PUNCTUATION)
        decoded = stripped.decode(errors="replace")
        if not PLAIN_WORD.fullmatch(decoded):
            ids = self.at_once(word)
        elif stripped != word:
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            # Plain letters are normalized and pre-tokenized per character, so call the model directly.
            ids = pack_ids(
                [t.id for t in self._tokenize(decoded.translate(self._spelling))]
            )
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _prepared(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        parts = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer is not None
            else [(letter, None)]
        )
        return "".join(part for part, _ in parts)
