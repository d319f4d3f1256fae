"""Words and five-word shingles of texts as 64-bit hashes, straight from Arrow buffers.

Words are runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), with A-Z in lower case and all other
letters as they are. Hashes depend on the words alone, so they are the same in
every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Most bytes of one text hashed at once, and of several texts together; they bound a
# task's memory, which takes some fifty bytes for each.
BLOCK, TOGETHER = 1 << 20, 1 << 17
_BASE = 0x5851F42D4C957F2D
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + 1, base, _U)
    factors[0] = 1
    return np.cumprod(factors)


POWERS, INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _hash_words(raw: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word; texts begin at ``cuts``."""
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    first = np.concatenate([[True], space[:-1]])
    first[cuts[cuts < len(raw)]] = True
    starts = np.flatnonzero(first & ~space)
    last = np.concatenate([first[1:] | space[1:], [True]])
    ends = np.flatnonzero(last & ~space) + 1
    letters = raw.astype(_U) + _U(1) + _U(32) * ((raw >= 65) & (raw <= 90))
    # Sums of letters times powers; a word's own part is moved to power zero.
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(letters * POWERS[: len(raw)], dtype=_U)])
    return mix((sums[ends] - sums[starts]) * INVERSE[starts]), starts, ends


def words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every text (null: empty) its words' hashes, first and end bytes."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + TOGETHER, side="right")) - 1)
        if offsets[stop] - offsets[row] > BLOCK:
            yield _long_words(data[offsets[row] : offsets[stop]])
        else:
            cuts = offsets[row : stop + 1] - offsets[row]
            if cuts[-1]:
                hashes, starts, ends = _hash_words(data[offsets[row] : offsets[stop]], cuts[:-1])
            else:
                hashes, starts, ends = np.empty(0, _U), np.empty(0, np.int64), np.empty(0, np.int64)
            bounds = np.searchsorted(starts, cuts)
            for cut, a, b in zip(cuts.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=False):
                yield hashes[a:b], starts[a:b] - cut, ends[a:b] - cut
        row = stop


def _long_words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of one text longer than a block, which is cut at white space."""
    parts, at = [], 0
    while at < len(raw):
        block = raw[at : at + BLOCK]
        if at + BLOCK < len(raw):
            spaces = np.flatnonzero((block == 32) | ((block >= 9) & (block <= 13)))
            # A word longer than a block is cut, always at the same places.
            block = block[: spaces[-1] + 1] if len(spaces) else block
        hashes, starts, ends = _hash_words(block, np.zeros(1, np.int64))
        parts.append((hashes, starts + at, ends + at))
        at += len(block)
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def shingles(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``size`` words, in order; of all words if they are fewer."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.zeros(len(hashes) - size + 1, _U)
    for i in range(size):
        total = total * _U(_BASE) + hashes[i : len(hashes) - size + 1 + i]
    return mix(total + _U(size))
