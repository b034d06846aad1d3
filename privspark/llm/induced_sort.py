"""Suffix sorting by induction, down to a stated depth.

The suffixes that begin at a local minimum of the text (LMS suffixes) are ordered first; the order
of all others follows from them by scanning queues, one per first letter: whoever leaves a queue
puts the suffix one position before it into that letter's queue. The queues are the letters'
ranges of one array on disk, and whole stretches of a queue move at a time. Names, types and ranks
are arrays in memory, about 90 bytes for each byte of text in all, so callers sort a few megabytes
at a time.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Entries of a queue handled at a time.
STRETCH = 1 << 21


def disk_array(size: int, dtype: type) -> np.ndarray:
    """An array in an unnamed temporary file, gone when the array is."""
    return np.memmap(tempfile.TemporaryFile(), dtype, "w+", shape=(max(size, 1),))[:size]


def _ascending(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one (S type); the last letter is unique and smallest."""
    ends = np.flatnonzero(np.r_[text[1:] != text[:-1], True])
    up = np.r_[text[ends[:-1]] < text[ends[1:]], True]
    return np.repeat(up, np.diff(np.r_[-1, ends]))


def _induce(text: np.ndarray, up: np.ndarray, seeds: np.ndarray, letters: int) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order (by first letter at least)."""
    sizes = np.bincount(text, minlength=letters)
    first = np.r_[0, np.cumsum(sizes)]
    out = disk_array(len(text), np.int64)
    head, tail = first[:-1].copy(), first[1:].copy()
    seed_ends = np.searchsorted(text[seeds], np.arange(letters + 1))

    def pass_on(queue: np.ndarray, to_up: bool) -> None:
        for i in range(0, len(queue), STRETCH):
            before = queue[i : i + STRETCH] - 1
            before = before[before >= 0]
            before = before[up[before] == to_up]
            letter = text[before]
            before = before[np.argsort(letter, kind="stable")]
            counts = np.bincount(letter, minlength=letters)
            at = 0
            for x in np.flatnonzero(counts):
                n = counts[x]
                if to_up:
                    tail[x] -= n
                    out[tail[x] : tail[x] + n] = before[at : at + n][::-1]
                else:
                    out[head[x] : head[x] + n] = before[at : at + n]
                    head[x] += n
                at += n

    for x in np.flatnonzero(sizes):
        done = first[x]
        while done < head[x]:
            done, start = head[x], done
            pass_on(out[start:done], False)
        pass_on(seeds[seed_ends[x] : seed_ends[x + 1]], False)
    for x in np.flatnonzero(sizes)[::-1]:
        if x == text[-1]:
            tail[x] -= 1
            out[tail[x]] = len(text) - 1
        done = first[x + 1]
        while done > tail[x]:
            done, end = tail[x], done
            pass_on(out[done:end][::-1], True)
        pass_on(out[first[x] : head[x]][::-1], True)
    return out


def _names(text: np.ndarray, order: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Ranks of the LMS substrings, which ``order`` has in order; equal ones share a rank."""
    stop = np.r_[lms[1:], len(text) - 1] + 1
    length = np.zeros(len(text), np.int64)
    length[lms] = stop - lms
    with np.errstate(over="ignore"):
        base = np.uint64(0x9E3779B97F4A7C15)
        power = np.cumprod(np.r_[np.uint64(1), np.full(int(length.max()), base)], dtype=np.uint64)
        offset = np.arange(len(text)) - np.repeat(np.r_[0, lms], np.diff(np.r_[0, lms, len(text)]))
        mixed = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        sums = np.r_[np.uint64(0), np.cumsum(mixed * power[np.minimum(offset, len(power) - 1)], dtype=np.uint64)]
        value = np.zeros(len(text), np.uint64)
        last = stop - 1
        value[lms] = sums[last] - sums[lms] + mixed[last] * power[last - lms]
    sorted_lms = order[length[order] > 0]
    new = (length[sorted_lms[1:]] != length[sorted_lms[:-1]]) | (value[sorted_lms[1:]] != value[sorted_lms[:-1]])
    rank = np.zeros(len(text), np.int64)
    rank[sorted_lms] = np.cumsum(np.r_[0, new])
    return rank[lms]


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text``, ordered by their first ``depth`` letters at least.

    ``text`` has small non-negative integers and ends with its only smallest one.
    """
    letters = int(text.max()) + 1
    up = _ascending(text)
    lms = np.flatnonzero(up[1:] & ~up[:-1]) + 1
    by_letter = lms[np.argsort(text[lms], kind="stable")]
    rank = _names(text, _induce(text, up, by_letter, letters), lms)
    # An LMS substring has at least two letters of its own, so ``reach`` of them span the depth.
    reach = 1
    while reach * 2 < depth + 2 and rank.max() + 1 < len(rank):
        later = np.zeros(len(rank), np.int64)
        later[:-reach] = rank[reach:] + 1
        key = rank * (len(rank) + 1) + later
        _, rank = np.unique(key, return_inverse=True)
        reach *= 2
    return _induce(text, up, lms[np.argsort(rank, kind="stable")], letters)


def repeated_starts(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Where in ``data`` (bytes) a string of ``length`` bytes begins that also begins elsewhere.

    ``ends`` are the ends of the pieces that ``data`` consists of; strings do not cross them.
    """
    sizes = np.diff(np.r_[0, ends])
    text = disk_array(len(data) + len(ends) + 1, np.uint16)
    piece = np.repeat(np.arange(len(ends)), sizes)
    text[:] = 1
    text[np.arange(len(data)) + piece] = data.astype(np.uint16) + 2
    text[-1] = 0
    order = sorted_suffixes(text, length)
    where = np.full(len(text), -1)
    where[np.arange(len(data)) + piece] = np.where(np.arange(len(data)) + length <= ends[piece], np.arange(len(data)), -1)
    order = where[order]
    order = order[order >= 0]
    words = np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))
    same = np.arange(max(len(order) - 1, 0))
    for offset in [*range(0, length - 7, 8), length - 8]:
        same = same[words[order[same] + offset] == words[order[same + 1] + offset]]
    found = np.zeros(len(data), bool)
    found[order[same]] = True
    found[order[same + 1]] = True
    return np.flatnonzero(found)
