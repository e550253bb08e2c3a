"""Suffix arrays by two-stage sorting, and common prefixes of neighbours in them.

Only suffixes that are smaller than the one after them are compared byte by
byte.  All others follow from these: going through the buckets of equal first
bytes in order, each suffix puts the one before it at the next free place of its
own bucket.
"""

from __future__ import annotations

import numpy as np


def big_endian_words(data: np.ndarray) -> np.ndarray:
    """For every place, the eight bytes from there as one number; zeros follow the last byte."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words <<= np.uint64(8)
        words |= padded[i:i + len(data)]
    return words


def smaller_than_next(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; ``last`` marks the last byte of every text."""
    step = np.zeros(len(data), np.int8)
    step[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1])
    step[last] = -1  # the end of a text comes before any byte
    decides = np.where(step != 0, np.arange(len(data)), len(data))
    decides = np.minimum.accumulate(decides[::-1])[::-1]
    return step[decides] > 0


def sorted_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Places ``at`` in the order of their next ``depth`` bytes, compared eight at a time."""
    at = at[np.argsort(words[at], kind="stable")]
    new = np.append(True, words[at[1:]] != words[at[:-1]])[:len(at)]
    for done in range(8, depth, 8):
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        group = np.cumsum(new)[tied]
        key = words[np.minimum(at[tied] + done, len(words) - 1)]
        order = np.lexsort((key, group))
        at[tied], key = at[tied][order], key[order]
        new[tied[1:]] |= key[1:] != key[:-1]
    return at


def suffix_array(data: np.ndarray, words: np.ndarray, first: np.ndarray, needed: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the suffixes that begin there, as far as their first ``depth`` bytes tell.

    ``data`` holds texts one after another; text i begins at ``first[i]``, and
    the last entry of ``first`` is the end.  Of each text, the suffixes at its
    first ``needed[i]`` places are returned, and a few more that these follow
    from.  Texts aren't empty.
    """
    begins = np.zeros(len(data) + 1, bool)
    begins[first] = True
    small = smaller_than_next(data, first[1:] - 1)
    # Suffixes that others follow from: up to the first small one at or after the last needed place.
    small_places = np.append(np.flatnonzero(small), len(data))
    stop = small_places[np.searchsorted(small_places, first[:-1] + needed - 1)]
    inside = stop < first[1:]
    upto = np.where(inside, stop, first[1:] - 1)
    wanted = np.zeros(len(data) + 1, np.int32)
    np.add.at(wanted, first[:-1], 1)
    np.add.at(wanted, upto + 1, -1)
    direct = sorted_directly(words, np.flatnonzero(small & (np.cumsum(wanted)[:-1] > 0)), depth)
    edges = np.searchsorted(data[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def put_before(places: np.ndarray, above: int) -> None:
        """Put the suffixes before ``places`` into their buckets, if they are larger and of a byte over ``above``."""
        before = places[~begins[places]] - 1
        before = before[~small[before] & (data[before] > above)]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts) if len(before) else []:
            induced[data[part[0]]].append(part)

    ends = first[1:][~inside]
    last = ends - 1
    for byte in np.unique(data[last]):
        induced[byte].append(last[data[last] == byte])
    out = []
    for byte in range(256):
        bucket, layer = [], np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        while len(layer):  # a suffix may put the one before it into the same bucket
            bucket.append(layer)
            before = layer[~begins[layer]] - 1
            layer = before[~small[before] & (data[before] == byte)]
        bucket = np.concatenate([*bucket, direct[edges[byte]:edges[byte + 1]]])
        if len(bucket):
            put_before(bucket, byte)
            out.append(bucket)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def common_prefixes(words: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of each place in ``order`` and the next one, ``most`` at most."""
    a, b = order[:-1], order[1:]
    length = np.full(len(a), most)
    alive = np.arange(len(a))
    for done in range(0, most, 8):
        i, j = a[alive] + done, b[alive] + done
        inside = np.maximum(i, j) < len(words)
        differs = np.where(inside, words[np.minimum(i, len(words) - 1)] ^ words[np.minimum(j, len(words) - 1)], ~np.uint64(0))
        ended = differs != 0
        same = sum((differs[ended] >> np.uint64(64 - 8 * k)) == 0 for k in range(1, 8))
        length[alive[ended]] = np.minimum(done + same, most)
        alive = alive[~ended]
    return length
