"""BPE merging of many words at once, in padded matrices of token ids.

Words are laid out by length, one row a word. In each step every row merges
its leftmost pair of minimum rank and closes the gap, so a matrix loses one
column a step; rows without a pair left are finished and leave the matrix.
Pairs are looked up in a hash table held in arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NO_PAIR = np.int32(2**31 - 1)
WIDTHS = (4, 8, 12, 16, 24, 32, 48, 64, 96, 128, 256)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """The token that two neighbouring tokens form; lower ids merge first."""

    def __init__(self, left: list[int], right: list[int], merged: list[int]):
        bits = max(4, (4 * len(merged)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.mask = np.int64(2**bits - 1)
        self.keys = np.full(2**bits, -1, np.int64)
        self.ranks = np.full(2**bits, NO_PAIR, np.int32)
        keys = np.array(left, np.int64) << 32 | np.array(right, np.int64)
        values, slots = np.array(merged, np.int32), self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of several for one slot the last stays
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _SPREAD) >> self.shift).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; NO_PAIR where none exists or a side is padding (-1)."""
        keys = (left.astype(np.int64) << 32 | right).ravel()  # below 0 with padding on a side
        found = np.full(len(keys), NO_PAIR)
        at, slots = np.arange(len(keys)), self._slots(keys)
        while len(at):
            there = self.keys[slots]
            hit = there == keys
            found[at[hit]] = self.ranks[slots[hit]]
            more = np.flatnonzero(~hit & (there != -1) & (keys >= 0))  # another pair is there: try the next slot
            at, keys, slots = at[more], keys[more], slots[more] + 1 & self.mask
        return found.reshape(left.shape)


def by_width(words: list[str], cells: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lays words of at most 256 bytes out by length: their places in the list,
    one row of padded bytes each, and their lengths. No matrix has more than
    ``cells`` cells."""
    raws = [word.encode() for word in words]
    lengths = np.fromiter(map(len, raws), np.int64, len(raws))
    starts = np.cumsum(lengths) - lengths
    letters = np.frombuffer(b"".join(raws) + bytes(WIDTHS[-1]), np.uint8)
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], WIDTHS, side="right")
    for width, low, high in zip(WIDTHS, [0, *ends], ends, strict=False):
        for at in range(low, high, cells // width):
            rows = order[at : min(at + cells // width, high)]
            yield rows, letters[starts[rows, None] + np.arange(width)], lengths[rows]


class PairMerger:
    """Merges rows of token ids by the pairs of one vocabulary."""

    def __init__(self, left: list[int], right: list[int], merged: list[int]):
        self.pairs = PairTable(left, right, merged)

    def merge(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The merged rows as little-endian unsigned 32-bit integers. Cells
        beyond a row's length are padding."""
        ids = np.where(np.arange(ids.shape[1]) < lengths[:, None], ids, np.int32(-1))
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(lengths)), [b""] * len(lengths)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            done = best == NO_PAIR
            kept = ids[done] >= 0
            tokens, end = ids[done][kept].astype("<u4").tobytes(), 0
            for row, size in zip(rows[done].tolist(), (4 * kept.sum(axis=1)).tolist(), strict=True):
                out[row] = tokens[end : end + size]
                end += size
            rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
            if not len(rows):
                break
            every, columns = np.arange(len(rows)), ids.shape[1]
            ids[every, at] = best
            ids = ids[np.arange(columns) != (at + 1)[:, None]].reshape(len(rows), columns - 1)
            ranks = ranks[np.arange(columns - 1) != at[:, None]].reshape(len(rows), columns - 2)
            if columns > 2:
                inner = at > 0
                ranks[every[inner], at[inner] - 1] = self.pairs.lookup(ids[every[inner], at[inner] - 1], best[inner])
                inner = at < columns - 2
                ranks[every[inner], at[inner]] = self.pairs.lookup(best[inner], ids[every[inner], at[inner] + 1])
        return out
