"""The best documents for each item of a query set: impact vectors in buckets by length, pruned by norms.

A score is the inner product of an item's term weights and a document's term
impacts.  Documents are ordered by the length of their vectors.  The longest
ones set the score that an item's next documents must reach; a bucket whose
longest vector can't reach it is left out for that item, by the Cauchy-Schwarz
inequality.  Inside a bucket the item's heaviest coordinates bound each score
from above, and only what passes is scored in full, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwatera.llm.scratch import Stage

#: Letters A-Z in lower case, other ASCII signs than letters and digits as blanks; bytes beyond ASCII stay.
_FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Coordinates of an item that bound a document's score before it is scored in full.
FOCUS = 8
#: Postings that one bucket holds at once.
BUCKET_POSTINGS = 2_000_000


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and signs beyond ASCII of a UTF-8 text; only A-Z become lower case."""
    return (text or b"").translate(_FOLDED).split()


class Items:
    """Some items of the query set: term codes and weights of each, and the least score that still matters."""

    def __init__(self, held: list[tuple[int, list[bytes]]]):
        self.ids = [i for i, _ in held]
        self.codes = {t: k for k, t in enumerate(sorted({t for _, own in held for t in own}))}
        self.terms = [np.array([self.codes[t] for t in own], np.int64) for _, own in held]
        self.least = np.ones(len(held), np.int64)
        self.weights = np.zeros(len(self.codes), np.int64)

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Set the terms' weights from the number of documents, and of those that hold each term code."""
        found = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(k, 0) + 1))) for k in range(len(self.codes))]
        self.weights = np.array(found, np.int64)
        self.terms = [own[np.argsort(-self.weights[own], kind="stable")] for own in self.terms]


def _flat(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit integers of all rows in a row, and the row number of each."""
    values = np.frombuffer(b"".join(column), "<i4").astype(np.int64)
    return values, np.repeat(np.arange(len(column)), [len(v) // 4 for v in column])


def count_terms(documents: DataFrame, items: Items) -> DataFrame:
    """Per document: id, its number of terms, and code and occurrences of each term that an item has."""
    codes = items.codes

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            n, held, times = [], [], []
            for text in b["text"]:
                found = terms(text)
                counts = Counter(found)
                known = counts.keys() & codes.keys()
                n.append(len(found))
                held.append(np.fromiter((codes[t] for t in known), "<i4", len(known)).tobytes())
                times.append(np.fromiter((counts[t] for t in known), "<i4", len(known)).tobytes())
            yield pd.DataFrame({"id": b["id"], "n": n, "codes": held, "times": times})

    return documents.mapInPandas(count, "id long, n long, codes binary, times binary").where("n > 0")


def _holding(counted: DataFrame) -> dict[int, int]:
    """Number of documents that hold each term code."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            code, n = np.unique(_flat(b["codes"])[0], return_counts=True)
            yield pd.DataFrame({"code": code, "n": n})

    found = counted.select("codes").mapInPandas(partial, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return {r.code: r.n for r in found.collect()}  # at most the terms of the items


def impact_vectors(counted: DataFrame, items: Items, documents: int, all_terms: int) -> DataFrame:
    """Per document that shares a term with an item: id, length, and code and impact of each such term.

    A coordinate is the impact times the root of the term's weight, so that
    common terms add little to the length.
    """
    weights = items.weights

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            (code, row), times = _flat(b["codes"]), _flat(b["times"])[0]
            size = 50 + (50 * b["n"].to_numpy(np.int64) * documents) // all_terms
            impact = (1_000_000_000 * times) // (1000 * times + 20 * size[row])
            length = np.sqrt(np.bincount(row, weights[code] * impact.astype(float) ** 2, len(b)))
            ends = np.cumsum([len(v) for v in b["codes"]])
            data = impact.astype("<i4").tobytes()
            yield pd.DataFrame(
                {"id": b["id"], "length": length, "codes": b["codes"], "impacts": [data[e - len(v) : e] for e, v in zip(ends, b["codes"], strict=True)]}
            )

    return counted.mapInPandas(weigh, "id long, length double, codes binary, impacts binary").where("length > 0")


def best_of_bucket(items: Items, ids: np.ndarray, lengths: np.ndarray, row: np.ndarray, code: np.ndarray, impact: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(item number, ids, scores) of the documents of one bucket that may be among an item's best ``k``.

    Raises the items' least scores to what the bucket's ``k``-th document reaches.
    """
    order = np.argsort(code, kind="stable")
    row, code, impact = row[order], code[order], impact[order]
    starts = np.searchsorted(code, np.arange(len(items.weights) + 1))
    score = items.weights[code] * impact
    square = score.astype(float) * impact
    longest = lengths.max()
    for q, own in enumerate(items.terms):
        weights = items.weights[own].astype(float)
        if math.sqrt(weights.sum()) * longest * (1 + 1e-9) < items.least[q]:
            continue
        postings = [slice(starts[t], starts[t + 1]) for t in own]
        total, seen = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        for p in postings[:FOCUS]:  # a term occurs once in a document, so plain sums by index are right
            total[row[p]] += score[p]
            seen[row[p]] += square[p]
        rest = math.sqrt(weights[FOCUS:].sum())
        bound = total + rest * np.sqrt(np.maximum(lengths**2 * (1 + 1e-9) - seen, 0))
        alive = bound * (1 + 1e-9) >= items.least[q]
        if not alive.any():
            continue
        for p in postings[FOCUS:]:
            total[row[p]] += score[p]
        found = np.flatnonzero(alive & (total >= items.least[q]))
        if len(found) > k:
            found = found[np.lexsort((ids[found], -total[found]))[:k]]
            items.least[q] = max(items.least[q], total[found[-1]])
        if len(found):
            yield q, ids[found], total[found]


def _search(vectors: DataFrame, items: Items, k: int) -> DataFrame:
    """Candidates (item, id, score) of all buckets; every item's best ``k`` documents are among them."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            filled = np.cumsum([len(v) // 4 for v in b["codes"]])
            for _, bucket in b.groupby(filled // BUCKET_POSTINGS, sort=False):
                (code, row), impact = _flat(bucket["codes"]), _flat(bucket["impacts"])[0]
                found = best_of_bucket(items, bucket["id"].to_numpy(), bucket["length"].to_numpy(), row, code, impact, k)
                for q, ids, scores in found:
                    yield pd.DataFrame({"item": items.ids[q], "id": ids, "score": scores})

    return vectors.mapInPandas(search, "item long, id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def search_ranked(
    documents: DataFrame, id_col: str, text: str, items: DataFrame, item_col: str, item_text: str, k: int = 50, block_terms: int = 1_000_000
) -> DataFrame:
    """``item_col``, ``rank``, ``id_col`` and ``score`` (long): the ``k`` best documents of every item.

    Rare terms weigh more, repeated ones add less and less, and long documents
    need more occurrences.  Equal scores rank by ascending id; documents that
    share no weighted term with the item are not ranked.  Items with one id
    count as one item that has the terms of all of them.  Rows with null ids
    are left out, null texts have no terms, repeated documents rank one after
    the other, and an empty table gives an empty result.  Ids must be long.

    Items are searched in blocks of about ``block_terms`` terms, the memory
    that driver and tasks need for them.
    """
    stage = Stage(documents.sparkSession)
    docs = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").cast("binary").alias("text"))
    asked = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("long").alias("item"), F.col(item_text).cast("string").cast("binary").alias("text"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for i, text in zip(b["item"], b["text"], strict=True):
                own = sorted(set(terms(text)))
                yield pd.DataFrame({"item": np.full(len(own), i), "term": own})

    asked = stage.write(asked.mapInPandas(split, "item long, term binary").distinct(), "items")
    blocks = asked.count() // block_terms + 1
    results = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).groupBy("item").agg(F.collect_list("term").alias("terms"))
        held = Items([(r.item, [bytes(t) for t in r.terms]) for r in own.orderBy("item").collect()])
        results.append(_search_block(stage, docs, held, k, str(block)))
    found = results[0]
    for other in results[1:]:
        found = found.unionByName(other)
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search_block(stage: Stage, docs: DataFrame, items: Items, k: int, name: str) -> DataFrame:
    counted = stage.write(count_terms(docs, items), f"counted-{name}")
    documents, all_terms = counted.agg(F.count("*"), F.sum("n")).first()
    if documents:
        items.weigh(documents, _holding(counted))
    by_length = [F.desc("length"), F.col("id")]
    vectors = impact_vectors(counted, items, documents, all_terms or 1).repartitionByRange(*by_length).sortWithinPartitions(*by_length)
    vectors = stage.write(vectors, f"vectors-{name}")
    stage.drop(f"counted-{name}")

    longest = vectors.agg(F.percentile_approx("length", 0.98)).first()[0] or 0.0
    first = stage.write(_ranked(_search(vectors.where(F.col("length") >= longest), items, k), k), f"longest-{name}")
    reached = {r.item: r.score for r in first.where(F.col("rank") == k).collect()}  # one row for each item
    items.least = np.array([reached.get(i, 1) for i in items.ids], np.int64)
    rest = _search(vectors.where(F.col("length") < longest), items, k)
    ranked = stage.write(_ranked(first.drop("rank").unionByName(rest), k), f"ranked-{name}")
    stage.drop(f"vectors-{name}")
    return ranked
