"""64-bit hashes of word shingles over whole texts."""

from __future__ import annotations

from itertools import accumulate, repeat

import numpy as np
from xxhash import xxh64_digest


def shingle_hashes(text: str | None, words: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``words`` words, in order and with repeats.

    A-Z count as lower case, and words end at ASCII white space.  A text of fewer
    words is one shingle, and a text without words has none.
    """
    if not text:
        return np.empty(0, dtype=np.uint64)
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if len(parts) <= words:
        shingles = [b" ".join(parts)] if parts else []
    else:
        joined = b" ".join(parts)
        starts = list(accumulate(map(len, parts), lambda at, n: at + n + 1, initial=0))
        shingles = [joined[a : b - 1] for a, b in zip(starts, starts[words:])]
    return np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(seed))), dtype=">u8").astype(np.uint64)
