"""An FM-index of a delimited vocabulary, searched for many words at once.

The vocabulary is one text with a delimiter before and behind each word. A
search holds, for each word, the range of sorted suffixes that begin with what
was read so far; reading one more code point to the left narrows the range.
"""

from __future__ import annotations

import numpy as np

DELIMITER = 1
SEARCH_ROWS = 20_000


def _suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The rank of the suffix at each place, by comparing beginnings that double in length."""
    rank, width = np.unique(text, return_inverse=True)[1], 1
    while rank.max() < len(text) - 1:
        rank = np.unique(rank * len(text) + np.roll(rank, -width), return_inverse=True)[1]
        width *= 2
    return rank


class FmIndex:
    def __init__(self, words: list[str]):
        """Index ``words``, which are distinct, not empty, and have no code point below 3."""
        codes = np.frombuffer("".join(f"\1{w}" for w in words).encode("utf-32-le"), "<u4")
        text = np.concatenate([codes, [DELIMITER, 0]]).astype(np.int64)
        self.size, rank = len(text), _suffix_ranks(text)
        self.symbols = np.unique(text)
        self.word_at = np.full(self.size, -1)
        self.word_at[rank[np.flatnonzero(text == DELIMITER)[:-1]]] = np.arange(len(words))
        before = np.searchsorted(self.symbols, text[np.argsort(rank) - 1])
        # For each symbol in turn, the suffixes that it precedes.
        self.preceded = np.sort(before * self.size + np.arange(self.size))

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """The index's own numbers of code points, -1 for those that no word has."""
        at = np.minimum(np.searchsorted(self.symbols, codes), len(self.symbols) - 1)
        return np.where(self.symbols[at] == codes, at, -1)

    def read(self, low, high, symbol) -> tuple[np.ndarray, np.ndarray]:
        """The ranges after one more symbol to the left; empty where no word goes on like that."""
        narrowed = np.searchsorted(self.preceded, symbol * self.size + low), np.searchsorted(self.preceded, symbol * self.size + high)
        return np.where(symbol < 0, 0, narrowed[0]), np.where(symbol < 0, 0, narrowed[1])

    def one_error(self, words: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the index): the indexed word replaces or adds one code point.

        The last ``exact`` code points of each word must agree. The part
        before them holds the error. Pairs can come more than once.
        """
        found = [self._one_error(words[i : i + SEARCH_ROWS], np.array(exact[i : i + SEARCH_ROWS])) for i in range(0, len(words), SEARCH_ROWS)]
        asked = [a + i * SEARCH_ROWS for i, (a, _) in enumerate(found)]
        return np.concatenate([np.empty(0, int), *asked]), np.concatenate([np.empty(0, int), *(b for _, b in found)])

    def _one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(w) for w in words])
        width = lengths.max() + 1
        # Each row is a word from its last code point to its first, and then delimiters.
        padded = "".join(w[::-1].ljust(width, "\1") for w in words).encode("utf-32-le")
        codes = self.numbers(np.frombuffer(padded, "<u4").reshape(-1, width))
        delimiter = np.full(len(words), self.numbers(np.array([DELIMITER]))[0])
        letters = np.arange(2, len(self.symbols))
        rows = np.arange(len(words))
        low, high = self.read(np.zeros(len(words), int), np.full(len(words), self.size), delimiter)
        changed = []  # for each number of read code points: rows, ranges
        for step in range(width):
            at = np.flatnonzero((exact[rows] <= step) & (step <= lengths[rows]))
            new_low, new_high = self.read(low[at, None], high[at, None], letters[None, :])
            one, letter = np.nonzero(new_high > new_low)
            state = rows[at[one]], new_low[one, letter], new_high[one, letter]
            replaced = (step < lengths[state[0]]) & (codes[state[0], step] != letters[letter])
            changed += [(step, state), (step + 1, tuple(s[replaced] for s in state))]
            low, high = self.read(low, high, codes[rows, step])
            on = (high > low) & (step < lengths[rows])
            rows, low, high = rows[on], low[on], high[on]
        asked, matched = [np.empty(0, int)], [np.empty(0, int)]
        for step in range(width):
            states = [s for n, s in changed if n == step]
            rows, low, high = (np.concatenate(part) for part in zip(*states))
            low, high = self.read(low, high, codes[rows, step])
            on, last = high > low, step == lengths[rows]
            asked.append(rows[on & last])
            matched.append(self.word_at[low[on & last]])
            changed.append((step + 1, tuple(s[on & ~last] for s in (rows, low, high))))
        return np.concatenate(asked), np.concatenate(matched)
