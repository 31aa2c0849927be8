"""Document fingerprints by consistent weighted sampling.

A document's terms are its five-word shingles, each weighing as often as it
occurs. For each sample every term draws, from its own hash, r and c from
Gamma(2, 1) and b from the unit interval; its weight S is lowered to
exp(r * (t - b)) with t = floor(ln S / r + b), and the term with the smallest
c / exp(r * (t - b) + r) wins (Ioffe, 2010). Two documents share a winning
(term, t) with a probability equal to their generalised Jaccard similarity,
sum(min(S, S')) / sum(max(S, S')).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from grantlake.llm.shingles import WIDTH, mix, text_shingles

SAMPLES = 64

_TERMS = 1024  # terms drawn for at once
_EMPTY = 0


def _gamma_quantiles() -> np.ndarray:
    """Gamma(2, 1) at 65,536 evenly spaced probabilities."""
    x = np.linspace(0, 40, 4_000_001)
    return np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


class WeightedSampler:
    """Draws ``samples`` consistent weighted samples from hashed terms."""

    def __init__(self, samples: int):
        self._factors = (mix(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1))[:, None]
        self._gamma = _gamma_quantiles()

    def _draw(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per sample the smallest value among ``terms``, its term and its t."""
        bits = (terms[None, :] * self._factors).view(np.uint16).reshape(len(self._factors), len(terms), 4)
        # r is the sum of two exponentials e + f, and b is f / r: so r * (1 - b) = e = -ln(u).
        u = bits[:, :, 2] + np.float32(0.5)
        values = self._gamma.take(bits[:, :, 3]) * (u / np.float32(65536))
        steps = np.zeros(values.shape, np.int32) if (heavy := np.flatnonzero(counts > 1)).size else None
        if steps is not None:
            e = -np.log(u[:, heavy] / 65536)
            r = e - np.log((bits[:, heavy, 1] + 0.5) / 65536)
            t = np.floor((np.log(counts[heavy]) + r - e) / r)
            steps[:, heavy] = t
            values[:, heavy] *= np.exp(-r * t)
        best = values.argmin(axis=1)
        rows = np.arange(len(best))
        return values[rows, best], terms[best], np.zeros(len(best), np.int32) if steps is None else steps[rows, best]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """16 bits of each winning (term, t)."""
        terms, counts = np.unique(shingles, return_counts=True)
        if not len(terms):
            return np.full(len(self._factors), _EMPTY, np.int16)
        least, term, step = self._draw(terms[:_TERMS], counts[:_TERMS])
        for k in range(_TERMS, len(terms), _TERMS):
            other = self._draw(terms[k : k + _TERMS], counts[k : k + _TERMS])
            wins = other[0] < least
            least, term, step = (np.where(wins, new, old) for new, old in zip(other, (least, term, step)))
        return (mix(term + step.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16).view(np.int16)


def signature(text: Column, samples: int = SAMPLES, width: int = WIDTH) -> Column:
    """Array of ``samples`` 16-bit integers that stands for the whole text.

    Equal texts have equal signatures. Null and texts without words have one
    signature in common; a text of fewer than ``width`` words is a single term.
    """

    @F.arrow_udf("array<short>")
    def sign(texts: pa.Array) -> pa.Array:
        sampler = WeightedSampler(samples)
        rows = [sampler.signature(x) for x in text_shingles(texts, width)]
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * samples
        return pa.ListArray.from_arrays(offsets, np.concatenate(rows) if rows else np.empty(0, np.int16))

    return sign(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: an estimate of two documents' generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(signature: Column) -> Column:
    """A signature as a string, four hexadecimal digits a sample."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x.cast("int").bitwiseAND(65535)), 4, "0"))), "")
