"""Token ids of many texts at once, equal to those of a word-level BPE tokenizer file."""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer

from kwatera.llm.words import chunks, mix

_SPACE, _LETTER, _DIGIT, _OTHER, _FOREIGN = range(5)
_KIND = np.full(256, _FOREIGN, np.uint8)
_KIND[33:127] = _OTHER
_KIND[[9, 10, 13, 32]] = _SPACE
_KIND[97:123] = _KIND[128:192] = _KIND[195] = _LETTER
_KIND[48:58] = _DIGIT
_BYTE, _PLACE = mix(np.arange(1, 257)), mix(np.arange(1, 257)) | np.uint64(1)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordTokenizer:
    """Encodes texts with a tokenizer file that splits lower-case words and ends them with ``</w>``.

    Texts of plain and Latin-1 letters are split with numpy, and each distinct
    word of a batch is encoded once.  All other texts go through the tokenizer
    library as they are.
    """

    def __init__(self, path: str):
        self.plain = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        to_byte = _byte_alphabet()
        ranks = {}
        for token, number in vocabulary.items():
            end = token.endswith("</w>") and token != "</w>"
            core = token[:-4] if end else token
            if all(c in to_byte for c in core) and not token.startswith("<|"):
                ranks[bytes(to_byte[c] for c in core) + b"\0" * end] = number
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[n for token, n in ranks.items() if token.endswith(b"\0")]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without special tokens."""
        out: list[np.ndarray] = []
        for _, part in chunks(texts):
            out += self._encode(part)
        return out

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        blobs = [unicodedata.normalize("NFC", t).lower().encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n".join(blobs) + b"\n", np.uint8)
        kind = _KIND[data]
        text_ends = np.cumsum([len(b) + 1 for b in blobs])
        odd = kind == _FOREIGN
        odd[1:] |= (data[:-1] == 195) & (data[1:] == 183)  # the division sign is no letter
        odd[1:] |= (data[:-1] == 195) & (data[1:] == 151)  # nor is the multiplication sign
        foreign = set(np.searchsorted(text_ends, np.flatnonzero(odd), side="right").tolist())
        foreign |= {i for i, t in enumerate(texts) if "<|" in t}
        for i in foreign:
            kind[text_ends[i] - len(blobs[i]) - 1 : text_ends[i]] = _SPACE
        new = np.diff(kind, prepend=_SPACE) != 0
        new |= kind == _DIGIT
        self._split_contractions(data, kind, new)
        starts = np.flatnonzero(new & (kind != _SPACE))
        if len(starts):
            stops = np.flatnonzero(new)
            ends = np.append(stops, len(data))[np.searchsorted(stops, starts, side="right")]
            ids, firsts, sizes, word = self._encode_distinct(data, starts, ends)
            offsets = np.concatenate([[0], np.searchsorted(starts, text_ends)])
        result = []
        for i, text in enumerate(texts):
            if i in foreign:
                result.append(np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32))
            elif len(starts):
                own = word[offsets[i] : offsets[i + 1]]
                n = sizes[own]
                at = np.repeat(firsts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
                result.append(ids[at])
            else:
                result.append(np.zeros(0, np.uint32))
        return result

    @staticmethod
    def _split_contractions(data: np.ndarray, kind: np.ndarray, new: np.ndarray) -> None:
        """An apostrophe that begins a run of signs takes the letters s, t, m, d, re, ve or ll after it."""
        for at in np.flatnonzero((data == 39) & new):
            tail = data[at + 1 : at + 3].tobytes()
            size = 2 if tail[:1] in (b"s", b"t", b"m", b"d") else 3 if tail in (b"re", b"ve", b"ll") else 0
            if size:
                new[at + 1] = False
                new[at + size] = True

    def _encode_distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of the distinct words in one array, first id and number of ids of each, and the word at each start."""
        sizes = ends - starts
        firsts = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
        with np.errstate(over="ignore"):
            hashes = np.add.reduceat(_BYTE[data[np.repeat(starts, sizes) + place]] * _PLACE[place & 255], firsts) + sizes.astype(np.uint64)
        word, distinct = pd.factorize(hashes)
        first = np.zeros(len(distinct), np.int64)
        first[word[::-1]] = np.arange(len(word))[::-1]
        raw = data.tobytes()
        joined = b"\0".join(raw[starts[i] : ends[i]] for i in first) + b"\0"
        ids = np.array(self.words.encode_ordinary(joined.decode("utf-8")), np.uint32)
        stops = np.flatnonzero(self.ends_word[ids]) + 1
        begins = np.concatenate([[0], stops[:-1]])
        return ids, begins, stops - begins, word


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept by each Python worker."""
    return WordTokenizer(path)
