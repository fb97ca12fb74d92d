"""Naming the words of texts by recompression, so that equal passages share long symbols.

Round by round, runs of one symbol and then pairs of neighbouring symbols are replaced by
new symbols. A symbol's name is a hash of what it stands for, so all tasks of a cluster give
equal stretches the same name without exchanging tables of names. Which neighbours pair up
depends on the two names alone: each round deals all names to a left and a right side, and a
left one joins a right one behind it. Two occurrences of a passage are therefore cut alike,
but for a few words at either end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_AGAIN = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
ROUNDS = 6


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> _HALF)) * _MIX_AGAIN
    values = (values ^ (values >> _HALF)) * _MIX_AGAIN
    return values ^ (values >> _HALF)


def window_codes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, from the hashes of the words."""
    count = len(words) - size + 1
    codes, done, reach = np.zeros(count, dtype=np.uint64), 0, 1
    while True:
        # Here ``words`` has a hash for every ``reach`` words.
        if size & reach:
            codes = mix(codes * _MIX + words[done : done + count])
            done += reach
        if reach * 2 > size:
            return codes
        words = mix(words[:-reach] * _MIX + words[reach:])
        reach *= 2


class Level:
    """Symbols of one round and, for windows, which of them the window alone determines.

    ``first[s]`` is the first symbol that is the same in every text for a window starting at
    word ``s``; ``last[e]`` is one past the last one for a window ending before word ``e``.
    """

    def __init__(self, names: np.ndarray, starts: np.ndarray, first: np.ndarray, last: np.ndarray):
        self.names, self.starts, self.first, self.last = names, starts, first, last

    def reduced(self, kept: np.ndarray, names: np.ndarray, first, last) -> Level:
        before = np.zeros(len(kept) + 1, dtype=np.int32)
        np.cumsum(kept, out=before[1:])
        return Level(names[kept], self.starts[kept], before[first], before[last])


def name_runs(level: Level) -> Level:
    """Replace runs of one symbol by symbols for its name and number."""
    names = level.names
    fresh = np.ones(len(names), dtype=bool)
    np.not_equal(names[1:], names[:-1], out=fresh[1:])
    runs = np.flatnonzero(fresh)
    length = np.zeros(len(names), dtype=np.uint64)
    length[runs] = np.diff(runs, append=len(names))
    named = np.where(length > 1, mix(names + length * _MIX), names)
    # A run at either end of a window may go on outside it.
    run = np.cumsum(fresh) - 1
    edges = np.append(runs, len(names)).astype(np.int32)
    after = np.append(edges[run + 1], len(names)).astype(np.int32)
    before = np.insert(edges[run], 0, 0).astype(np.int32)
    return level.reduced(fresh, named, after[level.first], before[level.last])


def name_pairs(level: Level, number: int) -> Level:
    """Replace pairs of a left and a right symbol by one symbol."""
    names = level.names
    left = (mix(names + np.uint64(number + 1 << 40)) & np.uint64(1)).astype(bool)
    joined = np.zeros(len(names), dtype=bool)
    joined[1:] = left[:-1] & ~left[1:]
    heads = np.flatnonzero(joined) - 1
    named = names.copy()
    named[heads] = mix(names[heads] * _MIX + names[heads + 1])
    # A right symbol at the start of a window, or a left one at its end, may pair up outside.
    right_padded = np.append(~left, False)
    left_padded = np.insert(left, 0, False)
    first = level.first + right_padded[level.first]
    last = level.last - left_padded[level.last]
    return level.reduced(~joined, named, first, last)


def levels(words: np.ndarray, rounds: int = ROUNDS) -> Iterator[Level]:
    """Levels of symbols from single words up; ``words`` holds a hash for every word."""
    places = np.arange(len(words) + 1, dtype=np.int32)
    level = Level(words, places[:-1], places, places)
    level = name_runs(level)
    for number in range(rounds):
        level = name_pairs(level, number)
        yield level


def anchors(words: np.ndarray, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``size`` words, hashed in ``codes``, the name and place of a symbol in it.

    Equal windows get equal names wherever they stand. The symbol is the longest, and of
    those the one with the lowest hash, among the highest-level symbols the window
    determines; neighbouring windows mostly share it. A window that determines no symbol of
    at least the third level is named by its own content, with place -1 less its start.
    """
    starts = np.arange(len(codes), dtype=np.int32)
    name = codes.copy()
    place = -1 - starts
    open_ = starts
    for level in reversed(list(levels(words))[2:]):
        first, last = level.first[open_], level.last[open_ + size]
        found = last > first
        best = _longest(level, len(words), first[found], last[found])
        name[open_[found]] = level.names[best]
        place[open_[found]] = level.starts[best]
        open_ = open_[~found]
        if not len(open_):
            break
    return name, place


def _longest(level: Level, end: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Index of the longest symbol in each range, ties to the lower hash, then to the first."""
    size = np.minimum(np.diff(level.starts, append=end), 255).astype(np.uint64)
    rank = size << np.uint64(56) | mix(level.names + _MIX) >> np.uint64(8)
    span = last - first
    best = first.copy()
    top = rank[first]
    for step in range(1, int(span.max(initial=0))):
        inside = np.flatnonzero(span > step)
        other = rank[first[inside] + step]
        better = other > top[inside]
        top[inside[better]] = other[better]
        best[inside[better]] = first[inside[better]] + step
    return best
