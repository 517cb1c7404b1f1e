"""Groups of documents whose texts are nearly the same, by dart min-hashing of word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwatera.llm.components import connected
from kwatera.llm.scratch import Stage
from kwatera.llm.words import chunks, hashed_words, mix, shingles

#: A signature of BANDS x ROWS coordinates: texts with a similarity of 0.8 share a band with a chance over 0.999.
BANDS, ROWS = 20, 5
#: Chance of at most 0, 1, 2, ... darts in a region of area one.
_POISSON = np.cumsum(np.exp(-1.0) / np.cumprod([1, *range(1, 12)]))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def dart_minhash(elements: np.ndarray, weights: np.ndarray | None = None, size: int = BANDS * ROWS) -> np.ndarray:
    """Signature of a weighted set: two sets agree in each coordinate with the chance of their weighted similarity.

    Darts are thrown at the plane over each element, weight by rank, at places
    that hash functions of the element alone decide.  A set is hit by the darts
    below its elements' weights; each dart belongs to one coordinate, which
    keeps its hit of lowest rank.  Ranks are opened slab by slab until every
    coordinate has a hit, so the work is about the number of elements plus
    ``size`` times its logarithm.  Weights are 1 unless given.
    """
    with np.errstate(over="ignore"):
        if weights is not None:
            cells = np.ceil(weights).astype(np.int64)
            cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
            room = np.repeat(weights, cells) - cell
            elements = mix(np.repeat(elements, cells) + cell.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        found = np.zeros(size, np.uint64)
        low, high = 0, int(np.ceil(size * (np.log(size) + 2) / max(len(elements), 1)))
        while True:
            slabs = np.arange(low, high, dtype=np.uint64)
            regions = mix(elements[None, :] ^ mix(slabs + np.uint64(77))[:, None]).ravel()
            hits = np.searchsorted(_POISSON, _unit(regions), side="right")
            which = np.repeat(np.arange(len(regions)), hits)
            darts = mix(regions[which] + (np.arange(len(which)) - np.repeat(np.cumsum(hits) - hits, hits)).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
            if weights is not None:
                below = _unit(mix(darts + np.uint64(1))) < room[which % len(elements)]
                which, darts = which[below], darts[below]
            rank = which // len(elements) + _unit(mix(darts + np.uint64(2)))
            order = np.argsort(-rank, kind="stable")  # of assignments to one coordinate the last, of lowest rank, stays
            place = (mix(darts + np.uint64(3)) % np.uint64(size)).astype(np.int64)[order]
            fresh = np.zeros(size, np.uint64)
            fresh[place] = darts[order]
            found = np.where(found == 0, fresh, found)
            if found.all():
                return found
            low, high = high, 2 * high


def _sketch(coordinates: np.ndarray) -> np.ndarray:
    """Four bits of each coordinate, sixteen coordinates in a long."""
    bits = np.zeros(-(-len(coordinates) // 16) * 16, np.uint64)
    bits[: len(coordinates)] = coordinates >> np.uint64(60)
    return np.bitwise_or.reduce(bits.reshape(-1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=1).view(np.int64)


def _may_be_alike(similarity: float) -> Column:
    """Whether ``sketch`` and ``other_sketch`` differ in no more coordinates than near copies do.

    The bound lies over five standard deviations beyond what a pair of just
    ``similarity`` is expected to differ in.
    """
    size = BANDS * ROWS
    most = size * (1 - similarity) + 5.2 * (size * similarity * (1 - similarity)) ** 0.5
    differ = F.lit(0)
    for k in range(-(-size // 16)):
        x = F.get("sketch", F.lit(k)).bitwiseXOR(F.get("other_sketch", F.lit(k)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x1111111111111111))
        differ = differ + F.bit_count(x)
    return differ <= most


def signatures(texts: DataFrame, text: str, words: int) -> DataFrame:
    """``texts`` with ``bands`` (hashes, null for texts without words), ``sketch`` (a few bits of the signature) and ``runs`` (their sorted word-run hashes)."""
    kept = [f for f in texts.schema if f.name != text]
    schema = T.StructType([*kept, T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.ArrayType(T.LongType())), T.StructField("runs", T.BinaryType())])

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = mix(np.arange(ROWS)) | np.uint64(1)
        names = mix(np.arange(BANDS))
        for b in batches:
            bands, sketches, runs = [], [], []
            for _, part in chunks(b[text]):
                hashes, offsets = hashed_words(part)
                for i in range(len(part)):
                    own = np.unique(shingles(hashes[offsets[i] : offsets[i + 1]], words))
                    coordinates = dart_minhash(own) if len(own) else None
                    with np.errstate(over="ignore"):
                        bands.append(None if coordinates is None else mix((coordinates.reshape(BANDS, ROWS) * powers).sum(1) + names).view(np.int64))
                    sketches.append(None if coordinates is None else _sketch(coordinates))
                    runs.append(np.unique((own >> np.uint64(32)).astype(np.uint32)).tobytes())
            yield b.drop(columns=text).assign(bands=bands, sketch=sketches, runs=runs)

    return texts.mapInPandas(sign, schema)


def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
        if len(x) > len(y):
            x, y = y, x
        same = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x) if len(x) else 0
        out.append(same / max(len(x) + len(y) - same, 1))
    return pd.Series(out, dtype="float64")


def _unpacked(runs: pd.Series) -> pd.Series:
    return runs.map(lambda r: np.frombuffer(r, np.int32))


#: Longs of a parity map.
_PARITY = 16


def _parities(runs: pd.Series) -> pd.Series:
    """For each set of runs a map of bits, each telling whether an odd number of the runs falls on it."""
    out = []
    for r in runs:
        n = np.bincount(np.frombuffer(r, np.uint32) % (64 * _PARITY), minlength=64 * _PARITY)
        out.append(np.packbits((n & 1).astype(np.uint8)).view(np.int64))
    return pd.Series(out, index=runs.index)


def runs_of_one(texts: DataFrame) -> DataFrame:
    """``id`` and ``alone``: how many ``runs`` of a text no other one of ``texts`` has; texts without such runs have no row."""
    unpack = F.pandas_udf(_unpacked, T.ArrayType(T.IntegerType()))
    holders = texts.select("id", F.explode(unpack("runs")).alias("run")).groupBy("run").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    return holders.where("n = 1").groupBy("id").agg(F.count("*").alias("alone"))


def _can_reach(similarity: float) -> Column:
    """Whether two texts can be near copies, by bounds that no near copies break.

    ``size`` is that of the runs in bytes, four each.  Texts differ at least in
    the runs that only one text has (``alone``), and in as many of the others as
    one text has more of them than the other.  They also differ in at least one
    run for each bit that their parity maps differ in.
    """
    size, other = F.col("size") / 4, F.col("other_size") / 4
    most = (1 - similarity) / (1 + similarity) * (size + other) + 1e-6
    differ = F.col("alone") + F.col("other_alone") + F.abs(size - F.col("alone") - other + F.col("other_alone"))
    bits = F.lit(0)
    for k in range(_PARITY):
        bits = bits + F.bit_count(F.get("parity", F.lit(k)).bitwiseXOR(F.get("other_parity", F.lit(k))))
    return (differ <= most) & (bits <= most)


def near_duplicate_groups(texts: DataFrame, id_col: str, text: str, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``id_col`` and ``group_id``: the smallest id among the documents that a chain of near copies joins.

    Near copies share at least ``similarity`` of their runs of ``words`` words
    (of both texts' distinct runs; a shorter text is one run).  Equal texts,
    null and empty ones each among themselves, always share a group.

    Equal texts stand for each other from the start.  Texts with a common band
    are compared with one leader of the band, then with the text there that has
    the smallest share of runs of its own.  What is still apart after that is
    compared with those texts of the other groups there that it can be alike to
    by exact bounds, so that no link is lost and a band full of copies costs a
    row for each.
    Rows with null ids, which have no group, are left out.  An empty table gives
    an empty table.
    """
    stage = Stage(texts.sparkSession)
    # null and empty texts are different texts, with nothing to compare
    known = texts.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.when(F.col(text).isNull(), F.lit(b"")).otherwise(F.unhex(F.md5(text))).alias("copy"), F.col(text).alias("text")
    )
    signed = stage.write(signatures(known, "text", words).withColumn("size", F.length("runs")), "signed")
    firsts = stage.write(signed.groupBy("copy").agg(F.min(F.struct("id", "size", "bands")).alias("f")).select("copy", "f.*"), "firsts")

    rows = firsts.where("bands is not null").select("id", "size", F.explode("bands").alias("band"))
    leaders = rows.groupBy("band").agg(F.min(F.struct("id", "size")).alias("l"), F.count("*").alias("n")).where("n > 1")
    rows = stage.write(rows.join(leaders.select("band", F.col("l.id").alias("b"), F.col("l.size").alias("other_size")), "band"), "bands")
    runs = signed.select("id", "runs").where("runs is not null")
    compare = F.pandas_udf(_similarity, T.DoubleType())

    def runs_of(ids: DataFrame, name: str) -> DataFrame:
        # the ids are written first: where they are few, the runs of all texts need no shuffle
        ids = stage.write(ids.distinct(), f"{name}-ids")
        return stage.write(runs.join(ids, "id", "left_semi").dropDuplicates(["id"]), f"{name}-runs")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stage.write(pairs.distinct(), f"{name}-pairs")
        own = runs_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), name)
        near = (
            pairs.join(own.select(F.col("id").alias("a"), F.col("runs").alias("x")), "a")
            .join(own.select(F.col("id").alias("b"), F.col("runs").alias("y")), "b")
            .select("a", "b", compare("x", "y").alias("alike"))
        )
        near = stage.write(near.where(F.col("alike") >= similarity).select("a", "b"), f"{name}-alike")
        for table in ("ids", "runs", "pairs"):
            stage.drop(f"{name}-{table}")
        return near

    def apart(links: DataFrame, name: str) -> DataFrame:
        """The bands that still hold several groups, each row with its group."""
        roots = connected(links, stage, name)
        named = rows.select("band", "id", "size").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
        several = named.groupBy("band").agg(F.min("root").alias("p"), F.max("root").alias("q")).where("p <> q").select("band")
        return stage.write(named.join(several, "band"), f"{name}-apart")

    close = F.least("size", "other_size") >= similarity * F.greatest("size", "other_size") - 8
    links = compared(rows.where(close & (F.col("id") != F.col("b"))).select(F.col("id").alias("a"), "b"), "first")
    left = apart(links, "first")
    own = runs_of(left.select("id"), "left")
    alone = stage.write(runs_of_one(own), "alone")
    parity = F.pandas_udf(_parities, T.ArrayType(T.LongType()))
    maps = stage.write(own.select("id", parity("runs").alias("parity")).join(alone, "id", "left").fillna(0, ["alone"]), "maps")
    stage.drop("left-runs")
    # of many edits of one text, that text has the fewest runs of its own
    left = left.join(alone, "id", "left").fillna(0, ["alone"])
    centre = left.groupBy("band").agg(F.min(F.struct((F.col("alone") / F.col("size")).alias("share"), "id", "size", "root")).alias("l"))
    centre = centre.select("band", "l.id", "l.size", "l.root").toDF("band", "b", "other_size", "other_root")
    apart_pair = F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")
    more = left.join(centre, "band").where(close & (F.col("root") != F.col("other_root"))).select(*apart_pair)
    links = links.unionByName(compared(more, "second"))
    left = apart(links, "second")
    stage.drop("bands")
    sketches = signed.select("id", "sketch").join(stage.write(left.select("id").distinct(), "rest-ids"), "id", "left_semi").dropDuplicates(["id"])
    left = stage.write(left.join(maps.join(sketches, "id"), "id"), "rest")
    other = left.select("band", *[F.col(c).alias(n) for c, n in (("id", "b"), *((c, f"other_{c}") for c in ("size", "root", "sketch", "alone", "parity")))])
    rest = left.join(other, "band").where((F.col("root") < F.col("other_root")) & _can_reach(similarity) & _may_be_alike(similarity)).select(*apart_pair)
    links = links.unionByName(compared(rest, "third"))

    roots = connected(links, stage, "all").withColumnRenamed("node", "id")
    groups = firsts.select("copy", "id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = groups.groupBy("root").agg(F.min("id").alias("group_id"))
    groups = groups.join(smallest, "root").select("copy", "group_id")
    found = signed.select("id", "copy").join(groups, "copy").select(F.col("id").alias(id_col), "group_id")
    return stage.keep_only(found, "groups")
