"""The search for repeated passages holds few bytes for each byte of text."""

import tracemalloc

import numpy as np

from kwatera.llm import repeated_passages


def test_a_block_needs_few_bytes_per_byte_of_text():
    text = np.random.default_rng(5).integers(97, 123, 4_000_000, np.uint8).tobytes()  # made-up letters
    tracemalloc.start()
    block = repeated_passages.Block(np.arange(4), [1_000_000] * 4, text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(block.starts) == len(text) - 4 * (repeated_passages.WINDOW - 1)
    assert peak < 12 * len(text)


def test_hashes_of_a_bucket_are_compared_range_by_range():
    rnd = np.random.default_rng(6)
    parts = [np.sort(rnd.integers(0, 1 << 40, 300_000).astype(np.uint64)) for _ in range(5)]
    parts[1][:1000] = parts[0][:1000]
    parts[1].sort()
    known = [np.zeros(len(p), bool) for p in parts]
    for at in repeated_passages._by_value(parts):
        held = [p[k] for p, k in zip(parts, at, strict=True)]
        assert sum(map(len, held)) < 2 * repeated_passages.HASHES_HELD
        repeated_passages._deal_out(repeated_passages._known_windows(held), known, at)
    seen = set()
    for part, flags in zip(parts, known, strict=True):
        want = []
        for value in part.tolist():
            want.append(value in seen)
            seen.add(value)
        assert flags.tolist() == want
