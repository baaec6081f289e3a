"""Token ids of many texts, each distinct word worked out once in a worker."""

from __future__ import annotations

import re
from functools import lru_cache

KNOWN_WORDS = 200_000
LONGEST_KNOWN = 100
# A run of white space with the word behind it, up to punctuation where letters or digits come before that.
# U+001C to U+001F are no white space to tokenizers.
WORD = re.compile(r"[^\S\x1c-\x1f]*(?:[^\W_]+(?=[!-/:-@\s]|\Z)|[\S\x1c-\x1f]+)|\s+")
# A space inside or at the end of a longer run of white space, which is one piece with what is before it.
INNER_SPACE = re.compile(r" (?=\s|\Z)(?<=\s )")
LATIN_LETTERS = [chr(c) for c in range(256) if chr(c).isalpha()]


class _Words(dict):
    """Token ids of words and of what lies between two spaces, the newest one or two times ``KNOWN_WORDS`` of them."""

    def __init__(self, encoder: WordEncoder):
        super().__init__()
        self.encoder, self.older = encoder, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            words = WORD.findall(key)
            found = self.encoder.word_ids(key) if len(words) == 1 else b"".join([self[word] for word in words])
        if len(key) > LONGEST_KNOWN:
            return found
        if len(self) >= KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class WordEncoder:
    """Encodes texts word by word, with the ids that the tokenizer gives the whole text.

    That needs a tokenizer that starts a new piece wherever white space starts,
    at the last space before a word, and where punctuation follows letters or
    digits, as the usual byte-level and word-level ones do. Recent words are
    remembered. Special tokens in a text are ordinary text.
    """

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(content)
        self.normalizer, self.splitter, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self.words = _Words(self)
        self.letters = str.maketrans({letter: self._split(letter)[-1] for letter in LATIN_LETTERS})
        self.to_lower = self._split("A") == self._split("a")
        self.before_letters = {space: self._split(f"{space}a") for space in ("", " ", "\n")}

    def _split(self, word: str) -> list[str]:
        plain = self.normalizer.normalize_str(word) if self.normalizer else word
        return [piece for piece, _ in self.splitter.pre_tokenize_str(plain)]

    def word_ids(self, word: str) -> bytes:
        letters = word.lstrip(" \n")
        like = self.before_letters.get(word[: len(word) - len(letters)])
        if like and letters.isalpha() and letters.isascii():  # split as a word of one letter is
            pieces = [*like[:-1], like[-1][:-1] + (letters.lower() if self.to_lower else letters)]
        elif like and letters.isalpha() and max(letters) <= "\xff":
            pieces = [*like[:-1], like[-1][:-1] + letters.translate(self.letters)]
        else:
            pieces = self._split(word)
        return b"".join([token.id.to_bytes(4, "little") for piece in pieces for token in self.model.tokenize(piece)])

    def ids(self, text: str | None) -> bytes:
        """The token ids of ``text``, little-endian unsigned 32-bit; none for NULL and empty texts."""
        if not text:
            return b""
        if "\0" in text or INNER_SPACE.search(text):
            words = WORD.findall(text)
        else:
            words = text.replace(" ", "\0 ").split("\0")
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(content: bytes) -> WordEncoder:
    """The encoder of a tokenizer file's content, kept by its worker from task to task."""
    return WordEncoder(content)
