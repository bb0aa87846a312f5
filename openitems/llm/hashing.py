"""Rolling hashes over words and bytes, computed for a whole buffer at once with numpy.

A sequence is hashed as a polynomial modulo 2**64 over random 64-bit values of its elements, then
mixed. Prefix sums make the hash of any stretch a subtraction, so the windows of a few megabytes
take a handful of array operations.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SEED = 20_240_229
_BASE = 0x9E37_79B9_7F4A_7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BITS = 12
_STEP = 1 << _BITS
#: Bytes of text whose words are hashed at a time.
_PIECE = 1 << 20

#: Random values for the 256 bytes.
BYTE_VALUES = np.random.Generator(np.random.PCG64(_SEED)).integers(
    1, 1 << 64, 256, np.uint64, endpoint=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58_476D_1CE4_E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D0_49BB_1331_11EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache
def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2… modulo 2**64."""
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _split_powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two short tables: a power below ``n`` is the product of one entry of each."""
    return _powers(base, _STEP), _powers(pow(base, _STEP, 1 << 64), 1 << (n // _STEP).bit_length())


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`stretch_hashes` takes the hash of any stretch of ``values``."""
    n = len(values)
    low, high = _split_powers(_BASE, n)
    terms = np.multiply.outer(high[:n // _STEP + 1], low).ravel()[:n]
    terms *= values
    out = np.zeros(n + 1, np.uint64)
    np.cumsum(terms, out=out[1:])
    return out


def stretch_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the elements from ``start`` up to ``end``, wherever in the buffer they stand."""
    low, high = _split_powers(_INVERSE, len(sums))
    return mixed((sums[end] - sums[start]) * low[start & (_STEP - 1)] * high[start >> _BITS])


def words(data: np.ndarray, offsets: np.ndarray,
          in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in the buffer, and the first word of each text (with a last end).

    ``in_word`` says for each of the 256 bytes whether it belongs to a word. Words end with their text.
    """
    inside = in_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word of the buffer, piece by piece, so that a very long text takes no more memory."""
    out, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        first = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, first + _PIECE, "right")))
        sums = prefix_sums(BYTE_VALUES[data[first:ends[upto - 1]]])
        out[done:upto] = stretch_hashes(sums, starts[done:upto] - first, ends[done:upto] - first)
        done = upto
    return out


def window_starts(firsts: np.ndarray, size: int) -> np.ndarray:
    """Where windows of ``size`` elements start that end within their text.

    ``firsts``: the first element of each text, and the number of elements as last value.
    """
    n = int(firsts[-1])
    room = np.zeros(n + 1, np.int64)
    lengths = np.diff(firsts)
    full = lengths >= size
    np.add.at(room, firsts[:-1][full], 1)
    np.add.at(room, firsts[1:][full] - size + 1, -1)
    return np.flatnonzero(np.cumsum(room[:n]) > 0)


def covered(starts: np.ndarray, size, n: int) -> np.ndarray:
    """Which of ``n`` elements lie in stretches of ``size`` elements from ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:n]) > 0


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(sums: np.ndarray, windows: np.ndarray, size: int,
                  anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group windows into runs that share an anchor: first window, number, anchor hash, run hash.

    The anchor of a window is the stretch of ``anchor`` elements in it with the smallest hash, the
    leftmost of equals. It depends on the window's content alone, so equal windows have equal
    anchors, wherever they stand. ``windows``: ascending starts of windows of ``size`` elements.
    """
    none = np.zeros(0, np.uint64)
    if not len(windows):
        return windows, windows, none, none
    at = np.arange(len(sums) - anchor)
    low = np.uint64((1 << 24) - 1)
    hashes = stretch_hashes(sums, at, at + anchor)
    if len(at) >= 1 << 24:
        # The place no longer fits beside 40 bits of hash: keep those bits' rank instead.
        rank = np.unique(hashes & ~low, return_inverse=True)[1].astype(np.uint64)
        low = np.uint64((1 << 32) - 1)
        ranked = rank << np.uint64(32)
    else:
        ranked = hashes & ~low
    place = (_sliding_minimum(ranked | at.astype(np.uint64), size - anchor + 1)[windows]
             & low).astype(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = (place[1:] != place[:-1]) | (np.diff(windows) != 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(windows)))
    start = windows[first]
    return start, count, hashes[place[first]], stretch_hashes(sums, start, start + count + size - 1)
