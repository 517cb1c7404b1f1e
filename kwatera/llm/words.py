"""Texts as arrays of word hashes, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are joined up to about so many characters for one pass over their bytes.
CHUNK_CHARS = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    x = np.asarray(x).astype(np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; by sorting, which is many times faster than hashing for large arrays."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


_BYTE = mix(np.arange(1, 257))
_PLACE = mix(np.arange(1001, 1001 + 64)) | np.uint64(1)
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[str]]]:
    """The texts in order, in lists of about ``CHUNK_CHARS`` characters, with the index of each list's first text."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if held and size + len(text) > CHUNK_CHARS:
            yield start, held
            start, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield start, held


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, and the offset of each text's first word (one more than texts).

    A word is a run of letters and digits; signs of the Latin-1 and general
    punctuation blocks separate words like ASCII punctuation does.
    """
    blobs = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(blobs) + b"\n", np.uint8)
    inside = _WORD_BYTE[data]
    for lead, size in ((0xC2, 2), (0xE2, 3)):
        at = np.flatnonzero(data == lead)
        for k in range(size):
            inside[at + k] = False
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edge[::2], edge[1::2]
    text_ends = np.cumsum([len(b) + 1 for b in blobs])
    offsets = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    if not len(starts):
        return np.zeros(0, np.uint64), offsets
    letters, sizes = data[inside], ends - starts
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(firsts, sizes)
    with np.errstate(over="ignore"):
        sums = np.add.reduceat(_BYTE[letters] * _PLACE[place & 63], firsts)
        return mix(sums + sizes.astype(np.uint64)), offsets


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; of the whole text if it has fewer words, none if it has none."""
    n = len(words) - size + 1
    if n < 1:
        size, n = len(words), min(1, len(words))
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mix(total)
