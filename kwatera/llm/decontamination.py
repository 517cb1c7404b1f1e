"""Documents that contain benchmark passages, found through shared word runs and, reworded ones too, latent semantic retrieval."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwatera.llm.words import chunks, hashed_words, shingles

#: Documents are compared in passages of two steps, one step apart.
STEP = 32
#: Items of fewer words are too short to tell a copy from chance and match nothing.
LEAST_WORDS = 8
#: Rows of a term matrix that tasks exchange together.
_TERMS_A_ROW = 256
#: Passages and items whose words are compared in one pass.
_PAIRS_AT_ONCE = 1 << 14


@dataclass
class LatentIndex:
    """Benchmark items in the space of the leading singular vectors of their TF-IDF matrix."""

    ids: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray  # sorted hashes
    term_vectors: np.ndarray  # idf times right singular vectors, one row for each term
    items: np.ndarray  # unit vectors
    runs: np.ndarray  # sorted hashes of word runs
    run_items: np.ndarray  # the item of each run
    own_terms: np.ndarray  # the different terms of each item, item after item
    own_counts: np.ndarray  # how often the item has each of them
    own_starts: np.ndarray  # first of each item's terms, and their number


def rare_runs(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of runs of ``LEAST_WORDS`` words, and the item of each.

    Every item has those of its runs that the fewest items share, so wording
    that many items have in common does not bring up all of them.
    """
    own = [np.unique(shingles(w, LEAST_WORDS)) for w in words]
    runs, item = np.concatenate(own), np.repeat(np.arange(len(own)), [len(r) for r in own])
    _, at, n = np.unique(runs, return_inverse=True, return_counts=True)
    fewest = np.minimum.reduceat(n[at], np.flatnonzero(np.diff(item, prepend=-1)))
    kept = n[at] == fewest[item]
    order = np.argsort(runs[kept], kind="stable")
    return runs[kept][order], item[kept][order]


def term_counts(terms: np.ndarray, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of each item's different words in the sorted ``terms``, their counts, and where each item begins."""
    own = [np.unique(np.searchsorted(terms, w), return_counts=True) for w in words]
    return np.concatenate([t for t, _ in own]), np.concatenate([n for _, n in own]), np.cumsum([0, *(len(t) for t, _ in own)])


def term_document_counts(texts: DataFrame, text: str, terms: np.ndarray) -> np.ndarray:
    """For each of the sorted ``terms`` (word hashes), the number of all texts that contain it."""
    known = texts.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, total = known.value, np.zeros(len(known.value) + 1, np.int64)
        for b in batches:
            for _, part in chunks(b[text]):
                words, offsets = hashed_words(part)
                place = _place(terms, words)
                seen = place + np.repeat(np.arange(len(part)), np.diff(offsets)) * (len(terms) + 1)
                total += np.bincount(pd.unique(seen) % (len(terms) + 1), minlength=len(terms) + 1)
        found = np.flatnonzero(total[:-1])
        yield pd.DataFrame({"term": found, "n": total[found]})

    rows = texts.select(text).mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(terms), np.int64)
    out[rows.term] = rows.n
    return out


def _place(terms: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Index of each word in the sorted terms, ``len(terms)`` for words that are not among them."""
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return np.where(terms[at] == words, at, len(terms))


def singular_vectors(rows: DataFrame, idf: np.ndarray, rank: int, passes: int = 3) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix with a row for each array ``terms`` of ``rows``.

    Randomised subspace iteration: each pass multiplies the matrix and its
    transpose with the current basis in the tasks that hold the rows, and only
    the sums, one row for each term, are orthonormalised on the driver.
    """
    basis = np.random.default_rng(5).standard_normal((len(idf), min(rank, len(idf))))
    context = rows.sparkSession.sparkContext
    for _ in range(passes):
        shared = context.broadcast((idf, np.linalg.qr(basis)[0]))

        def multiply(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            idf, basis = shared.value
            total = np.zeros_like(basis)
            for b in batches:
                for terms in b["terms"]:
                    at, n = np.unique(np.asarray(terms, np.int64), return_counts=True)
                    row = n * idf[at]
                    row = row / max(np.linalg.norm(row), 1e-9)
                    total[at] += row[:, None] * (row @ basis[at])
            starts = range(0, len(total), _TERMS_A_ROW)
            yield pd.DataFrame({"start": starts, "part": [total[k : k + _TERMS_A_ROW].astype("<f4").tobytes() for k in starts]})

        def add(b: pd.DataFrame) -> pd.DataFrame:
            part = np.sum([np.frombuffer(p, "<f4") for p in b["part"]], axis=0, dtype=np.float32)
            return pd.DataFrame({"start": b["start"].iloc[:1], "part": [part.tobytes()]})

        sums = rows.mapInPandas(multiply, "start long, part binary").groupBy("start").applyInPandas(add, "start long, part binary")
        basis = np.zeros_like(basis)
        for r in sums.toLocalIterator():
            part = np.frombuffer(r["part"], "<f4").reshape(-1, basis.shape[1])
            basis[r["start"] : r["start"] + len(part)] = part
        shared.unpersist()
    return np.linalg.qr(basis)[0]


def build_index(texts: DataFrame, text: str, items: DataFrame, item_id: str, passage: str, answer: str | None, rank: int) -> LatentIndex | None:
    """Index of one block of items; term weights come from all ``texts``.  None if no item is long enough."""
    cols = [F.col(item_id).alias("id"), F.col(passage).alias("passage"), (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer")]
    found = items.select(*cols).where("id is not null and passage is not null").toPandas()
    words = [hashed_words([p])[0] for p in found.passage]
    kept = [i for i, w in enumerate(words) if len(w) >= LEAST_WORDS]
    if not kept:
        return None
    words = [words[i] for i in kept]
    answers = [hashed_words([found.answer[i] or ""])[0] for i in kept]
    terms = np.unique(np.concatenate(words))
    n = max(texts.count(), 1)
    idf = np.log1p(n / (1 + term_document_counts(texts, text, terms)))
    rows = texts.sparkSession.createDataFrame([(np.searchsorted(terms, w).tolist(),) for w in words], "terms array<long>")
    vectors = singular_vectors(rows, idf, rank)
    weighted = (idf[:, None] * vectors).astype(np.float32)
    latent = np.stack([weighted[np.searchsorted(terms, w)].sum(0) for w in words])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    return LatentIndex(found["id"].to_numpy()[kept], words, answers, terms, weighted, latent, *rare_runs(words), *term_counts(terms, words))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with the rows of the table as bits of one integer."""
    masks: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        masks[w] = masks.get(w, 0) | (1 << i)
    row, full = (1 << len(a)) - 1, (1 << len(a)) - 1
    for w in b.tolist():
        if m := masks.get(w):
            hit = row & m
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def find_passages(
    texts: DataFrame,
    id_col: str,
    text: str,
    items: DataFrame,
    item_id: str,
    passage: str,
    answer: str | None = None,
    rank: int = 128,
    cosine: float = 0.45,
    overlap: float = 0.6,
    block: int = 20_000,
) -> DataFrame:
    """``id_col``, ``item_id``, ``cosine`` and ``overlap``: a row for each text and benchmark item that it contains.

    Every text is cut into overlapping passages.  Items whose latent vector has
    at least ``cosine`` with a passage are candidates, and so are those that
    share a rare run of words with it, which every verbatim copy does; the
    ``cosine`` of these can be lower.  Of a candidate, the
    longest common subsequence with the words around the passage must cover
    ``overlap`` of its words.  If ``answer`` names a column, a reworded item
    (under 0.9) counts only where all words of its answer stand there too.

    Items are taken in blocks of at most ``block``, each held by every task.
    Null and empty texts contain nothing, and items of under eight words match
    nothing.  Equal rows of ``texts`` each give their own rows.
    """
    spark = texts.sparkSession
    key = next(f for f in texts.schema if f.name == id_col)
    item = next(f for f in items.schema if f.name == item_id)
    schema = T.StructType([T.StructField(id_col, key.dataType), T.StructField(item_id, item.dataType), T.StructField("cosine", T.DoubleType()), T.StructField("overlap", T.DoubleType())])
    found = spark.createDataFrame([], schema)
    blocks = -(-items.count() // block)
    for k in range(blocks):
        index = build_index(texts, text, items.where(F.pmod(F.xxhash64(item_id), F.lit(blocks)) == k), item_id, passage, answer, rank)
        if index is None:
            continue
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for b in batches:
                rows = [(first + i, *hit) for first, part in chunks(b[text]) for i, *hit in _search(shared.value, part, cosine, overlap)]
                at = [r[0] for r in rows]
                yield pd.DataFrame({id_col: b[id_col].iloc[at].to_numpy(), item_id: [shared.value.ids[r[1]] for r in rows], "cosine": [r[2] for r in rows], "overlap": [r[3] for r in rows]})

        found = found.unionByName(texts.select(id_col, text).mapInPandas(search, schema))
    return found


def _search(index: LatentIndex, texts: list[str], cosine: float, overlap: float) -> Iterator[tuple[int, int, float, float]]:
    words, offsets = hashed_words(texts)
    if not len(words):
        return
    sizes = np.diff(offsets)
    steps = -(-sizes // STEP)
    first_step = np.cumsum(steps) - steps
    owner = np.repeat(np.arange(len(texts)), steps)
    step_start = offsets[:-1][owner] + (np.arange(len(owner)) - first_step[owner]) * STEP
    place = _place(index.terms, words)
    hits = np.flatnonzero(place < len(index.terms))
    if not len(hits):
        return
    of_hit = np.searchsorted(step_start, hits, side="right") - 1
    starts = np.flatnonzero(np.diff(of_hit, prepend=-1))
    sums = np.zeros((len(owner) + 1, index.term_vectors.shape[1]), np.float32)
    sums[of_hit[starts]] = np.add.reduceat(index.term_vectors[place[hits]], starts, axis=0)
    same = np.append(owner[1:] == owner[:-1], False)
    passages = sums[:-1] + sums[1:] * same[:, None]
    passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
    near = passages @ index.items.T
    best: dict[tuple[int, int], tuple[float, float]] = {}
    candidates = near >= cosine
    candidates[_shared_runs(index, words, place, step_start)] = True
    steps, items = np.nonzero(candidates)
    lengths = np.array([len(w) for w in index.words])[items]
    low = np.maximum(offsets[owner[steps]], step_start[steps] - lengths)
    high = np.minimum(offsets[owner[steps] + 1], step_start[steps] + 2 * STEP + lengths)
    possible = np.flatnonzero(_words_in_common(index, place, hits, items, low, high) / lengths >= overlap)
    for s, i, a, b in zip(steps[possible], items[possible], low[possible], high[possible], strict=True):
        doc, own, around = owner[s], index.words[i], words[a:b]
        share = common_subsequence(own, around) / len(own)
        if share < overlap or share < 0.9 and not np.isin(index.answers[i], around).all():
            continue
        best[doc, i] = max(best.get((doc, i), (0.0, 0.0)), (share, float(near[s, i])))
    for (doc, i), (share, close) in best.items():
        yield int(doc), int(i), close, share


def _words_in_common(index: LatentIndex, place: np.ndarray, hits: np.ndarray, items: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How many words each item shares with the words from ``low`` to ``high``, in any order: no common subsequence is longer."""
    size = len(place) + 1
    found = np.sort(place[hits] * size + hits)  # the known words by term, then by position
    out = np.zeros(len(items), np.int64)
    for k in range(0, len(items), _PAIRS_AT_ONCE):
        part = slice(k, k + _PAIRS_AT_ONCE)
        first = index.own_starts[items[part]]
        n = index.own_starts[items[part] + 1] - first
        begins = np.cumsum(n) - n
        at = np.arange(n.sum()) + np.repeat(first - begins, n)
        term = index.own_terms[at] * size
        there = np.searchsorted(found, term + np.repeat(high[part], n)) - np.searchsorted(found, term + np.repeat(low[part], n))
        out[part] = np.add.reduceat(np.minimum(there, index.own_counts[at]), begins)
    return out


def _shared_runs(index: LatentIndex, words: np.ndarray, place: np.ndarray, step_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages and items that have a rare run in common."""
    known = np.concatenate([[0], np.cumsum(place < len(index.terms))])
    starts = np.flatnonzero(known[LEAST_WORDS:] - known[:-LEAST_WORDS] == LEAST_WORDS)
    if not len(starts):
        return starts, starts
    runs = shingles(words, LEAST_WORDS)[starts]
    low, high = np.searchsorted(index.runs, runs), np.searchsorted(index.runs, runs, side="right")
    n = high - low
    at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    return np.repeat(np.searchsorted(step_start, starts, side="right") - 1, n), index.run_items[at]
