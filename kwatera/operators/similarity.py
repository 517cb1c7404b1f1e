"""Near-duplicate descriptions: MinHash signatures, LSH banding, exact Jaccard on candidates.

Text -> words (lower-cased plain text split on white space) -> set of 3-word
shingles (64-bit hashes) -> K min-hashes -> B bands of R rows.  Two offers
become candidates when any band matches; every candidate pair is then
checked with the exact Jaccard similarity of the shingle sets, so the
result holds no false positive.  With B=20, R=5 a pair at J=0.9 is a
candidate with probability > 0.9999.

Offers with identical shingle sets are collapsed first: one representative
goes through LSH and the pairs of a copy group are produced directly, so a
large group of copies costs its output, not a bucket self-join.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwatera.functions.text import WS
from kwatera.session import written

# The min-hash step runs as an Arrow-batched pandas UDF; shipping this module's
# functions by value means executors need numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
MIN_WORDS = 50
BANDS = 20
ROWS_PER_BAND = 5
MIN_SIMILARITY = 0.8


def shingle_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, shingles): distinct hashed 3-word shingles of texts with at least MIN_WORDS words."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.col(text_col)), f"{WS}+", " ")), " ")
    d = docs.select(F.col(id_col).alias("id"), words.alias("w")).where(
        F.col("w").isNotNull() & (F.size("w") >= MIN_WORDS)
    )
    sh = F.transform(
        F.sequence(F.lit(0), F.size("w") - SHINGLE_WORDS),
        lambda i: F.xxhash64(F.get(F.col("w"), i), F.get(F.col("w"), i + 1), F.get(F.col("w"), i + 2)),
    )
    return d.select("id", F.array_sort(F.array_distinct(sh)).alias("shingles"))


def _hash_family(k: int, seed: int = 20240601) -> tuple[np.ndarray, np.ndarray]:
    """k multiply-add hash functions on 64-bit words (odd multipliers), fixed by ``seed``."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63, size=k, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**63, size=k, dtype=np.uint64)
    return a, b


_A, _B = _hash_family(BANDS * ROWS_PER_BAND)


def _min_hashes(shingles: pd.Series) -> pd.Series:
    """Per row, the minimum of each hash function over the row's shingle hashes."""
    out = []
    with np.errstate(over="ignore"):
        for arr in shingles:
            x = np.asarray(arr, dtype=np.int64).view(np.uint64)
            h = _A[:, None] * x[None, :] + _B[:, None]
            out.append(h.min(axis=1).view(np.int64))
    return pd.Series(out)


def _signature(shingles):
    """BANDS * ROWS_PER_BAND min-hashes, computed with numpy over Arrow batches."""
    return F.pandas_udf(_min_hashes, "array<bigint>")(shingles)


def jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs (id_a < id_b) of texts whose shingle-set Jaccard similarity is at least ``min_similarity``."""
    sets = shingle_sets(docs, id_col, text_col)
    copy = F.sha2(F.array_join(F.col("shingles").cast("array<string>"), ","), 256)
    # Written once: every later step reads these sets, most of them only the narrow columns.
    sets = written(sets.withColumn("copy", copy), "sets")
    # Copy groups: identical shingle sets.
    groups = sets.groupBy("copy").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n"))
    members = sets.select("id", "copy").join(groups, "copy").select("id", "rep", "n")
    reps = sets.join(groups.select(F.col("rep").alias("id"), "copy"), ["id", "copy"]).select("id", "shingles")

    sig = reps.select("id", _signature(F.col("shingles")).alias("sig"))
    bands = sig.select(
        "id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(BANDS - 1)),
                lambda b: F.xxhash64(F.slice(F.col("sig"), b * ROWS_PER_BAND + 1, ROWS_PER_BAND)),
            )
        ).alias("band", "bucket"),
    )
    bands = written(bands, "bands")
    a, b = bands.alias("a"), bands.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.id") < F.col("b.id")))
        .select(F.col("a.id").alias("ra"), F.col("b.id").alias("rb"))
        .distinct()
    )
    # Written first: where the candidates are few, the sets of all texts need no shuffle.
    cand = written(cand, "candidates")
    s = sets.select("id", "shingles")
    scored = (
        cand.join(s.withColumnRenamed("id", "ra").withColumnRenamed("shingles", "sa"), "ra")
        .join(s.withColumnRenamed("id", "rb").withColumnRenamed("shingles", "sb"), "rb")
        .select("ra", "rb", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )
    # Representative pairs expand to their members; members of one copy group pair with J = 1.
    ma, mb = members.alias("ma"), members.alias("mb")
    across = (
        scored.join(ma, F.col("ma.rep") == F.col("ra"))
        .join(mb, F.col("mb.rep") == F.col("rb"))
        .select(F.col("ma.id").alias("x"), F.col("mb.id").alias("y"), "similarity")
    )
    copies = members.where("n > 1")
    ma, mb = copies.alias("ma"), copies.alias("mb")
    within = (
        ma.join(mb, (F.col("ma.rep") == F.col("mb.rep")) & (F.col("ma.id") < F.col("mb.id")))
        .select(F.col("ma.id").alias("x"), F.col("mb.id").alias("y"), F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), F.col("similarity").cast("double")
    )
