"""Which candidate passages are compared word by word with a benchmark item."""

import numpy as np

from kwatera.llm import decontamination as D
from kwatera.llm.words import hashed_words


def _index(items):
    words = [hashed_words([t])[0] for t in items]
    terms = np.unique(np.concatenate(words))
    vectors = np.eye(len(terms), dtype=np.float32)
    latent = np.stack([vectors[np.searchsorted(terms, w)].sum(0) for w in words])
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    nothing = [np.zeros(0, np.uint64)] * len(items)
    return D.LatentIndex(np.arange(len(items)), words, nothing, terms, vectors, latent, *D.rare_runs(words), *D.term_counts(terms, words))


def test_only_passages_with_enough_words_in_common_are_compared(monkeypatch):
    rng = np.random.default_rng(3)
    draw = lambda n: " ".join(f"w{k}" for k in rng.zipf(1.3, n) % 300)
    items = [draw(n) for n in (8, 15, 30, 59)]
    texts = [draw(n) for n in rng.integers(0, 400, 60)] + [f"{draw(50)} {item} {draw(70)}" for item in items]
    index, exact, compared = _index(items), D.common_subsequence, []
    monkeypatch.setattr(D, "common_subsequence", lambda a, b: compared.append(exact(a, b)) or compared[-1])
    found = sorted(D._search(index, texts, 0.1, 0.6))
    few = len(compared)
    monkeypatch.setattr(D, "_words_in_common", lambda index, place, hits, items, low, high: np.full(len(items), 1 << 20))
    assert found == sorted(D._search(index, texts, 0.1, 0.6))
    assert {(60 + i, i) for i in range(4)} <= {(doc, item) for doc, item, *_ in found}
    assert few < len(compared) - few  # without the count of shared words more are compared, for the same rows
