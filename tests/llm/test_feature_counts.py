"""Feature counts on their way to the models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stagecraft.llm.features import Features, pack_counts, unpack_counts


def test_packed_counts_are_the_counts_in_a_fraction_of_the_size():
    # Made-up texts: many different words, one word, none.
    texts = [" ".join(f"word{i * i}" for i in range(2000)), "ab", "", None]
    counts = Features().counts(pa.array(texts)).to_pylist()
    packed = [pack_counts(pairs) for pairs in counts]
    assert len(packed[0]) < len(counts[0]) / 3
    unpacked = unpack_counts(packed)
    assert len(unpacked) == len(texts)
    for pairs, expected in zip(unpacked, counts):
        assert np.array_equal(pairs, np.frombuffer(expected, np.uint32).reshape(-1, 2))
