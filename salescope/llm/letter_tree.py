"""K-d trees over the letter counts of words, for finding words one edit apart.

Letters are counted in 32 bins by the low five bits of their code points, so that any alphabet fits;
letters that share a bin can only bring words closer, never hide a neighbour. Each bin has two bits:
"at least one" and "at least two". The L1 distance of two count vectors is then the number of bits
that differ, and a cut of the tree ("at least so many of this letter") is one bit.

A replaced letter adds at most one count and takes one away; an added or deleted letter does only
one of these. So the bits that one word lacks and those it has too many of are each at most one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from salescope.workers import ship_by_value

ship_by_value(__name__)

# (letters that the other word may have more, and less) by how much longer the other word is.
ROOM = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_NONE = np.uint64(0)


def letters_of(words: list[str]) -> np.ndarray:
    """Code points, a row for each of ``words``; they are equally long."""
    size = len(words[0]) if words else 0
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), size)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """The letter counts of each row as 64 bits."""
    counts = np.zeros((len(letters), 32), np.uint32)
    rows = np.arange(len(letters))
    for column in (letters & 31).T:
        counts[rows, column] += 1
    return ((counts > 0) * _BITS[:32]).sum(1, dtype=np.uint64) | ((counts > 1) * _BITS[32:]).sum(1, dtype=np.uint64)


@dataclass(frozen=True)
class Box:
    """Words that have all bits of ``ones`` and none of ``zeros``: a leaf with a ``number`` and the
    ``rows`` it was built from, or two smaller boxes."""

    ones: np.uint64
    zeros: np.uint64
    number: int = 0
    rows: np.ndarray | None = None
    halves: tuple[Box, Box] | None = None


def build(counts: np.ndarray, most: int) -> Box:
    """Halve the space by the most balanced bit until at most ``most`` rows are in a leaf, or until
    its rows are all equal."""
    numbers = iter(range(2 * len(counts) + 1))

    def box(rows: np.ndarray, ones: np.uint64, zeros: np.uint64) -> Box:
        if len(rows) > most:
            own = counts[rows]
            share = np.array([np.count_nonzero(own & bit) for bit in _BITS]) / len(rows)
            cut = np.abs(share - 0.5).argmin()
            if 0 < share[cut] < 1:
                has = (own & _BITS[cut]) != 0
                return Box(ones, zeros, halves=(box(rows[~has], ones, zeros | _BITS[cut]),
                                                box(rows[has], ones | _BITS[cut], zeros)))
        return Box(ones, zeros, next(numbers), rows)

    return box(np.arange(len(counts)), _NONE, _NONE)


def search(tree: Box, counts: np.ndarray, more: int, less: int) -> Iterator[tuple[Box, np.ndarray]]:
    """The leaves that may hold a word with at most ``more`` letters more and ``less`` letters less,
    each with the rows of ``counts`` that it may concern. Boxes too far away are pruned."""
    waiting = [(tree, np.arange(len(counts)))]
    while waiting:
        box, rows = waiting.pop()
        own = counts[rows]
        rows = rows[(np.bitwise_count(box.ones & ~own) <= more) & (np.bitwise_count(box.zeros & own) <= less)]
        if len(rows) and box.halves:
            waiting += [(half, rows) for half in box.halves]
        elif len(rows):
            yield box, rows


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of letters of ``a`` becomes that of ``b`` by exactly one replaced, added or
    deleted letter. The rows of ``b`` are as long as those of ``a``, or one letter longer or shorter."""
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    size = a.shape[1]
    if size == b.shape[1]:
        return (a != b).sum(1) == 1
    front = np.logical_and.accumulate(a == b[:, :size], 1).sum(1)
    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return front + back >= size


def near_pairs(tree: Box, letters: np.ndarray, counts: np.ndarray, other: np.ndarray,
               other_counts: np.ndarray, step: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``other`` and rows of ``letters`` (in ``tree``) that are one edit apart."""
    more, less = ROOM[letters.shape[1] - other.shape[1]]
    for leaf, rows in search(tree, other_counts, more, less):
        own = counts[leaf.rows]
        part = max(1, step // len(own))
        for some in (rows[i:i + part] for i in range(0, len(rows), part)):
            asked = other_counts[some][:, None]
            close = (np.bitwise_count(own & ~asked) <= more) & (np.bitwise_count(asked & ~own) <= less)
            left, right = np.nonzero(close)
            left, right = some[left], leaf.rows[right]
            fits = one_edit(other[left], letters[right])
            yield left[fits], right[fits]
