"""Asymmetric numeral system for token ids, with interleaved states and checkpoints.

Ids are dealt in rows over ``LANES`` states that share one stream of 32-bit
words, so each step codes a whole row at once. Every ``SECTION_ROWS`` rows the
states and the place in the stream are kept as a checkpoint, from which a
reader can start, with a checksum of the ids behind it.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 1024
SECTION_ROWS = 128
SECTION = LANES * SECTION_ROWS
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


class FrequencyTable:
    """Counts of token ids, scaled so that they fill a power of two; every counted id keeps a share."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, counts = np.asarray(ids)[order].astype(np.uint32), np.asarray(counts, float)[order]
        self.bits = max(12, len(ids).bit_length() + 3)
        room = (1 << self.bits) - len(ids)
        shares = 1 + np.floor(counts / max(counts.sum(), 1) * room).astype(np.int64)
        if len(ids):
            shares[counts.argmax()] += (1 << self.bits) - shares.sum()
        self.share = shares.astype(np.uint64)
        self.start = (shares.cumsum() - shares).astype(np.uint64)
        self.place = np.zeros(int(self.ids.max(initial=0)) + 1, np.uint32)
        self.place[self.ids] = np.arange(len(ids), dtype=np.uint32)
        self.at = np.repeat(np.arange(len(ids), dtype=np.uint32), shares)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes, list[int], list[int]]:
        """The words, and for each checkpoint the states, the place in the words and the checksum of its ids."""
        places = self.place[ids]
        places = np.append(places, np.repeat(places[-1:], -len(ids) % LANES)).reshape(-1, LANES)
        share, start = self.share[places], self.start[places]
        limit, gap = share << np.uint64(63 - self.bits), np.uint64(1 << self.bits) - share
        state, words, written, checkpoints = np.full(LANES, LOW), [], 0, []
        for row in range(len(places) - 1, -1, -1):
            full = state >= limit[row]
            if full.any():
                words.append(state[full].astype("<u4"))
                written += len(words[-1])
                state = np.where(full, state >> WORD, state)
            whole = state // share[row]
            state += whole * gap[row] + start[row]
            if row % SECTION_ROWS == 0:
                checkpoints.append((state.astype("<u8").tobytes(), written))
        stream = np.concatenate(words[::-1]).tobytes() if words else b""
        checks = [zlib.crc32(ids[at : at + SECTION].astype("<u4").tobytes()) for at in range(0, len(ids), SECTION)]
        return stream, b"".join(s for s, _ in checkpoints[::-1]), [written - w for _, w in checkpoints[::-1]], checks

    def decode(self, n: int, stream: bytes, states: bytes, places: list[int], checks: list[int], first: int = 0, end: int | None = None) -> np.ndarray:
        """Ids ``first`` to ``end`` of ``n`` encoded ones, read from the checkpoint before them on."""
        end = n if end is None else min(end, n)
        words, states = np.frombuffer(stream, "<u4"), np.frombuffer(states, "<u8").reshape(-1, LANES)
        mask, bits = np.uint64((1 << self.bits) - 1), np.uint64(self.bits)
        begin, sections = first // SECTION, []
        for section in range(begin, -(-end // SECTION)):
            size = min(SECTION, n - section * SECTION)
            state, at = states[section].astype(np.uint64), places[section]
            found = np.empty((-(-size // LANES), LANES), np.uint32)
            for row in found:
                slot = state & mask
                row[:] = self.at[slot]
                state = self.share[row] * (state >> bits) + slot - self.start[row]
                low = np.flatnonzero(state < LOW)
                if len(low):
                    state[low] = (state[low] << WORD) | words[at : at + len(low)]
                    at += len(low)
            ids = self.ids[found.ravel()[:size]]
            if zlib.crc32(ids.astype("<u4").tobytes()) != checks[section]:
                raise ValueError(f"token ids from {section * SECTION} on do not match their checksum")
            sections.append(ids)
        return np.concatenate(sections)[first - begin * SECTION :][: end - first] if sections else np.empty(0, np.uint32)
