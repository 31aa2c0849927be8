"""Simple-8b coding: whole numbers packed into 64-bit words.

The upper four bits of a word select how many numbers its other sixty bits
hold, and how wide each is. Numbers are packed in blocks of ``BLOCK``; a block
begins with a new word, so any block can be read without those before it. A
number of more than 60 bits is escaped: a word with selector 0 holds its upper
four bits, the next one the rest. Both directions work on whole arrays.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
# Numbers in a word by selector, from 1 on; each gets an equal share of 60 bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)

_U = np.uint64
_BITS = [60 // n for n in COUNTS]
_IN_WORD = np.array([0, *COUNTS, 0])


def _places(starts: np.ndarray, selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the numbers of words with one selector belong, and their shifts inside the word."""
    slots = np.arange(COUNTS[selector - 1])
    return starts[:, None] + slots, slots.astype(_U) * _U(_BITS[selector - 1])


def _selectors(numbers: np.ndarray) -> np.ndarray:
    """Per number, the selector of a word that begins with it and holds as many numbers of its block as fit."""
    blocks = -(-len(numbers) // BLOCK)
    padded = np.zeros(blocks * BLOCK, numbers.dtype)
    padded[: len(numbers)] = numbers
    # The greatest of the numbers that a word would hold; zeros follow each block.
    greatest = np.pad(padded.reshape(blocks, BLOCK), ((0, 0), (0, COUNTS[0])))
    selectors, held = np.full((blocks, BLOCK), len(COUNTS), np.int8), 1
    for count, bits in zip(COUNTS[-2::-1], _BITS[-2::-1]):
        greatest = np.maximum(greatest[:, : held - count], greatest[:, count - held :])
        # Numbers that fit into a word of more also fit into all words of fewer.
        selectors -= greatest[:, :BLOCK] < 1 << bits if bits < 8 * numbers.itemsize else np.True_
        held = count
    return selectors.reshape(-1)[: len(numbers)]


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``numbers`` (unsigned), and the index of each block's first word."""
    selectors, numbers, n = _selectors(numbers), numbers.astype(_U), len(numbers)
    at = np.arange(n)
    ends = np.minimum((at // BLOCK + 1) * BLOCK, n)
    following = np.minimum(at + _IN_WORD[selectors], ends)

    # All blocks are walked side by side, a word of each at a time.
    reached, found = at[::BLOCK], []
    while len(reached):
        found.append(reached)
        after = following[reached]
        reached = after[after < ends[reached]]
    begins = np.zeros(n, bool)
    begins[np.concatenate([at[:0], *found])] = True
    starts = np.flatnonzero(begins)
    words = selectors[starts].astype(_U) << _U(60)
    for selector in np.unique(selectors[starts]).tolist():
        own = np.flatnonzero(selectors[starts] == selector)
        places, shifts = _places(starts[own], selector)
        values = np.where(places < ends[starts[own], None], numbers[np.minimum(places, n - 1)], _U(0))
        words[own] |= np.bitwise_or.reduce((values << shifts) & _U((1 << 60) - 1), axis=1)
    upper = numbers[starts] >> _U(60)
    escaped = np.flatnonzero(upper)
    offsets = np.searchsorted(starts, at[::BLOCK])
    return np.insert(words, escaped, upper[escaped]), offsets + np.searchsorted(escaped, offsets)


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers in ``words``, whose blocks begin at ``offsets``; all blocks but the last are full."""
    numbers = np.zeros(n, _U)
    selectors = (words >> _U(60)).astype(np.int64)
    before = np.cumsum(_IN_WORD[selectors]) - _IN_WORD[selectors]
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    starts = before - before[offsets][block] + block * BLOCK
    ends = np.minimum((block + 1) * BLOCK, n)
    for selector in np.unique(selectors[selectors > 0]).tolist():
        own = np.flatnonzero(selectors == selector)
        places, shifts = _places(starts[own], selector)
        values = (words[own, None] >> shifts) & _U((1 << _BITS[selector - 1]) - 1)
        inside = places < ends[own, None]
        numbers[places[inside]] = values[inside]
    escaped = selectors == 0
    numbers[starts[escaped]] |= words[escaped] << _U(60)
    return numbers
