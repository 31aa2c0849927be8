"""Words of Arrow string arrays, handled once for each distinct word."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2_000_000


def give_back_memory() -> None:
    """Return memory that Arrow and the C library keep for reuse to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of runs of ``texts`` of about ``size`` bytes, or of one longer text.

    Python workers outlive their tasks, so unused memory is given back at the end.
    """
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    yield from ((i, j) for i, j in zip(cuts, cuts[1:]) if j > i)
    give_back_memory()


def coded_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words between ASCII white space, the code of each word in order, and each text's bounds in the codes."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    bounds = words.offsets.to_numpy()
    # Words hold no line feed, and splitting one text is much faster than reading them one by one.
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary), "\n")
    distinct = joined[0].as_py().split("\n") if len(coded.dictionary) else []
    return distinct, coded.indices.to_numpy(), bounds - bounds[0]
