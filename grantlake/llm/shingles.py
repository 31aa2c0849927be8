"""Word n-gram hashes of whole Arrow batches of texts.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; ``A-Z`` compare as ``a-z``. A shingle is a
run of ``width`` words; a text with fewer words is one shingle, a text without
words has none. Hashes have 64 bits and depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from grantlake.llm.words import give_back_memory

WIDTH = 5

_U = np.uint64
_SLICE_BYTES = 1 << 20  # texts are hashed in slices of about this size, so memory stays small
_WORD_POWERS = 1 << 12


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (Stafford's finaliser, variant 13)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, _U), np.full(n - 1, base, _U)]), dtype=_U)


def _byte_values() -> np.ndarray:
    lower = np.arange(256)
    lower[65:91] += 32
    values = mix(lower.astype(_U) + _U(0x9E3779B97F4A7C15))
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_BYTES = _byte_values()
_IN_WORD = _powers(0x5851F42D4C957F2D, _WORD_POWERS)
_BEYOND = 0x2545F4914F6CDD1D  # multiplier for each further _WORD_POWERS bytes of one word


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and, per text, the index of its first word.

    ``bounds`` holds the texts' byte offsets in ``data``, the end included.
    """
    values = _BYTES[data]
    inside = values != 0
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.empty(0, _U), np.zeros(len(bounds), np.int64)
    at = np.arange(len(data))
    at[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    weights = _IN_WORD[at & (_WORD_POWERS - 1)]
    far = at >= _WORD_POWERS
    if far.any():
        steps = at[far] // _WORD_POWERS
        weights[far] *= _powers(_BEYOND, int(steps.max()) + 1)[steps]
    return mix(np.add.reduceat(values * weights, starts)), np.searchsorted(starts, bounds)


def _shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text, the hashes of its shingles in order, repeats included."""
    sums = np.zeros(len(words), _U)
    for k, power in enumerate(_powers(0xD6E8FEB86659FD93, width)[: len(words)]):
        sums[: len(words) - k] += words[k:] * power
    hashes = mix(sums)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= width:
            yield hashes[start : end - width + 1]
        elif end > start:
            own = words[start:end] * _powers(0xD6E8FEB86659FD93, width)[: end - start]
            yield mix(own.sum(dtype=_U, keepdims=True) + _U(end - start))
        else:
            yield np.empty(0, _U)


def text_shingles(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """Shingle hashes of each text of a string array, in order; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, "right")) - 1)
        bounds = offsets[at : end + 1]
        part = data[bounds[0] : bounds[-1]]
        if len(part):
            yield from _shingle_hashes(*_word_hashes(part, bounds - bounds[0]), width)
        else:
            yield from (np.empty(0, _U) for _ in range(end - at))
        at = end
    give_back_memory()  # Python workers outlive their tasks
