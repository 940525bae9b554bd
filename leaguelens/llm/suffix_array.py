"""Suffix arrays by induced sorting, and permuted common prefixes, with numpy.

The input is a list of byte strings.  They are joined with a separator after each, smaller than any byte and
different from every other separator, so no common prefix reaches beyond a string's end.
"""

from __future__ import annotations

import numpy as np


def joined(strings: list[bytes]) -> np.ndarray:
    """The strings as codes 1 to 256, each followed by a separator 0."""
    codes = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int16) + np.int16(1)
    codes[np.cumsum([len(s) + 1 for s in strings]) - 1] = 0
    return codes


def _smaller(codes: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last one counts as smaller."""
    n = len(codes)
    step = np.append(np.diff(codes), 1)
    at = np.where(step != 0, np.arange(n), n - 1)
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _by_code(positions: np.ndarray, codes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Positions by their code, ascending, in their given order within a code."""
    if not len(positions):
        return []
    own = codes[positions]
    order = np.argsort(own, kind="stable")
    cuts = np.flatnonzero(np.diff(own[order])) + 1
    return [(int(codes[part[0]]), part) for part in np.split(positions[order], cuts)]


def _induce(codes: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the leftmost-smaller suffixes ``seeds`` imply."""
    size = 257
    seeded: dict[int, np.ndarray] = dict(_by_code(seeds, codes))
    larger_parts: list[list[np.ndarray]] = [[] for _ in range(size)]
    none = np.empty(0, seeds.dtype)

    def before(found: np.ndarray, kind: bool) -> list[tuple[int, np.ndarray]]:
        found = found[found > 0] - 1
        return _by_code(found[smaller[found] == kind], codes)

    # Larger suffixes, ascending: each puts the one before it at the end of that one's bucket.
    for c in range(size):
        at = 0
        while at < len(larger_parts[c]):
            new = np.concatenate(larger_parts[c][at:])
            at = len(larger_parts[c])
            for d, part in before(new, False):
                larger_parts[d].append(part)
        for d, part in before(seeded.get(c, none), False):
            larger_parts[d].append(part)
    larger = [np.concatenate(p) if p else none for p in larger_parts]
    # Smaller suffixes, descending: likewise from the other end.
    smaller_parts: list[list[np.ndarray]] = [[] for _ in range(size)]
    for c in range(size - 1, -1, -1):
        at = 0
        while at < len(smaller_parts[c]):
            new = np.concatenate(smaller_parts[c][at:])
            at = len(smaller_parts[c])
            for d, part in before(new, True):
                smaller_parts[d].append(part)
        for d, part in before(larger[c][::-1], True):
            smaller_parts[d].append(part)
        if c == 0:  # separators are smaller than all else; nothing induces them
            smaller_parts[0] = [seeded.get(0, none)[::-1]]
    return np.concatenate([x for c in range(size) for x in (larger[c], *(p[::-1] for p in reversed(smaller_parts[c])))])


def _common(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | None = None) -> np.ndarray:
    """Length of the common prefix of suffixes ``a`` and ``b``, up to ``most`` or a separator."""
    out, here, n = np.zeros(len(a), np.int32), np.arange(len(a)), 0
    while len(here):
        x = codes[a[here] + n]
        same = (x == codes[b[here] + n]) & (x != 0)
        here = here[same]
        n += 1
        out[here] = n
        if most is not None:
            here = here[most[here] > n]
    return out


def _sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a string of names in order of their first ``depth`` names; sorts twice as many names in each recursion."""

    def deeper(rank: np.ndarray, known: int) -> np.ndarray:
        if known >= depth or rank.max() == len(rank) - 1:
            return np.argsort(rank, kind="stable")
        pair = rank.astype(np.int64) * (len(rank) + 1)
        pair[: max(0, len(rank) - known)] += rank[known:] + 1
        return deeper(np.unique(pair, return_inverse=True)[1], known * 2)

    return deeper(names, 1)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` in order of the suffixes there, by ``depth`` codes at least."""
    smaller = _smaller(codes)
    seeds = np.flatnonzero((smaller & ~np.concatenate(([True], smaller[:-1]))) | (codes == 0)).astype(np.int32)
    # Induced from the seeds in any order, the substrings between seeds come out sorted.
    first = _induce(codes, smaller, seeds)
    is_seed = np.zeros(len(codes), bool)
    is_seed[seeds] = True
    substrings = first[is_seed[first]]
    length = np.zeros(len(codes), np.int32)
    length[seeds] = np.diff(np.append(seeds, len(codes) - 1)) + 1
    a, b = substrings[:-1], substrings[1:]
    # a substring may end in a separator, where the common prefix ends one code early
    ends = np.where(codes[np.minimum(b + length[b] - 1, len(codes) - 1)] == 0, length[b] - 1, length[b])
    equal = (length[a] == length[b]) & (codes[a] != 0)
    equal[equal] = _common(codes, a[equal], b[equal], ends[equal]) >= ends[equal]
    name = np.zeros(len(codes), np.int64)
    name[substrings] = np.concatenate(([0], np.cumsum(~equal)))
    return _induce(codes, smaller, seeds[_sort_names(name[seeds], depth // 2 + 1)])


def repeated_windows(strings: list[bytes], width: int) -> list[np.ndarray]:
    """For each string, which of its substrings of ``width`` bytes also start anywhere else in the strings."""
    codes = joined(strings)
    order = suffix_array(codes, width)
    previous = np.full(len(codes), -1, np.int64)
    previous[order[1:]] = order[:-1]
    at = np.arange(len(codes))
    # Where the neighbour moved along by one, the common prefix is one shorter than at the position before.
    follows = np.zeros(len(codes), bool)
    follows[1:] = (previous[1:] == previous[:-1] + 1) & (previous[:-1] >= 0) & (codes[:-1] == codes[previous[:-1]]) & (codes[:-1] != 0)
    heads = np.flatnonzero(~follows & (previous >= 0))
    prefix = np.zeros(len(codes), np.int64)
    prefix[heads] = _common(codes, heads, previous[heads])
    head = np.maximum.accumulate(np.where(follows, 0, at))
    long = prefix[head] - (at - head) >= width
    long[previous[long]] = True
    ends = np.cumsum([len(s) + 1 for s in strings])
    return [long[e - len(s) - 1 : max(e - width, e - len(s) - 1)] for s, e in zip(strings, ends.tolist())]
