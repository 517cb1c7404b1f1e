"""Training sequences of fixed length, each filled with lexically related documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwatera.llm.ranges import even_parts
from kwatera.llm.scratch import Stage
from kwatera.llm.tokens import word_tokenizer
from kwatera.llm.words import mix

PIECES = "at long, start long, length long, ids_crc32 long, sequence_id long, offset long"


def token_rows(texts: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """For each ``row`` and ``text`` of ``texts`` the row, its number of tokens, checksums of its full windows, and the rest.

    ``rest`` holds the ids after the last full window as 32-bit little-endian
    integers, and ``ahead`` the different ids before it, then how often each
    occurs there.  ``key`` is the smallest hash of all pairs of neighbouring ids
    of the text, which texts with much in common tend to share.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for b in batches:
            tokens, windows, rests, aheads, keys = [], [], [], [], []
            for ids in encoder.encode([t or "" for t in b.column("text").to_pylist()]):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                full = len(ids) // window * window
                pairs = mix(ids[:-1].astype(np.uint64) << np.uint64(32) | ids[1:]) if len(ids) > 1 else mix(ids)
                tokens.append(len(ids))
                windows.append([zlib.crc32(ids[i : i + window].tobytes()) for i in range(0, full, window)])
                rests.append(ids[full:].tobytes())
                aheads.append(np.concatenate(np.unique(ids[:full], return_counts=True)).astype("<u4").tobytes())
                keys.append(int(pairs.min().view(np.int64)))
            columns = [pa.array(tokens, pa.int64()), pa.array(windows, pa.list_(pa.int64())), pa.array(rests, pa.binary()), pa.array(aheads, pa.binary()), pa.array(keys, pa.int64())]
            yield pa.RecordBatch.from_arrays([b.column("row"), *columns], names=["row", "tokens", "full", "rest", "ahead", "key"])

    made = [T.StructField("tokens", T.LongType()), T.StructField("full", T.ArrayType(T.LongType())), T.StructField("rest", T.BinaryType()), T.StructField("ahead", T.BinaryType()), T.StructField("key", T.LongType())]
    return texts.select("row", "text").mapInArrow(encode, T.StructType([texts.schema["row"], *made]))


def term_counts(rest: bytes, ahead: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The different ids of a whole text, sorted, and how often each occurs."""
    terms, n = np.frombuffer(ahead, "<u4").reshape(2, -1)
    own = np.frombuffer(rest, "<u4")
    ids, at = np.unique(np.concatenate([terms, own]), return_inverse=True)
    return ids, np.bincount(at, np.concatenate([n, np.ones(len(own))]))


def document_counts(rows: DataFrame) -> np.ndarray:
    """For each token id, the number of all documents that contain it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << 16, np.int64)
        for b in batches:
            for rest, ahead in zip(b["rest"], b["ahead"], strict=True):
                own = np.concatenate([np.frombuffer(rest, "<u4"), np.frombuffer(ahead, "<u4")[: len(ahead) // 8]])
                seen = np.zeros(max(len(total), own.max(initial=0) + 1), bool)
                seen[own] = True
                total = np.pad(total, (0, len(seen) - len(total)))
                total += seen
        found = np.flatnonzero(total)
        yield pd.DataFrame({"id": found, "n": total[found]})

    counts = rows.select("rest", "ahead").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(counts["id"].max() + 1 if len(counts) else 1, np.int64)
    out[counts["id"]] = counts.n
    return out


class LexicalIndex:
    """Inverted index of one shard's documents with BM25 weights; document frequencies are those of the whole corpus.

    ``counted`` has the different ids of each whole document and their counts.
    """

    def __init__(self, counted: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray, k1: float = 1.2, b: float = 0.75):
        sizes = np.array([n.sum() for _, n in counted])
        self.terms = [ids[idf[ids] > 0] for ids, _ in counted]
        ids = np.concatenate([c[0] for c in counted])
        n = np.concatenate([c[1] for c in counted])
        owner = np.repeat(np.arange(len(counted)), [len(c[0]) for c in counted])
        weight = idf[ids] * n * (k1 + 1) / (n + k1 * (1 - b + b * sizes[owner] / max(sizes.mean(), 1)))
        order = np.argsort(ids, kind="stable")
        self.documents, self.weights = owner[order], weight[order]
        self.starts = np.searchsorted(ids[order], np.arange(len(idf) + 1))
        self.size = len(counted)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents, best match of ``seed`` first."""
        terms = self.terms[seed]
        low, n = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        score = np.bincount(self.documents[at], self.weights[at], self.size)
        left = np.flatnonzero(unused)
        return left[np.argsort(-score[left], kind="stable")]


def pack_shard(documents: list[np.ndarray], index: LexicalIndex, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece: every window is filled from one seed's neighbours.

    The document that reaches the end of a window is cut there, and what is
    left of it is the seed of the next window, so that only the last one can
    have room left.
    """
    unused = np.array([len(d) > 0 for d in documents])
    sequence, offset, seed, start = 0, 0, -1, 0
    while seed >= 0 or unused.any():
        if seed < 0:
            seed, start = int(unused.argmax()), 0
            unused[seed] = False
        queue = iter(index.neighbours(seed, unused))
        while seed >= 0:
            length = min(len(documents[seed]) - start, window - offset)
            yield seed, start, length, sequence, offset
            offset, start = offset + length, start + length
            if start == len(documents[seed]):
                seed, start = next(queue, -1), 0
                if seed >= 0 and offset < window:
                    unused[seed] = False
            if offset == window:
                sequence, offset = sequence + 1, 0
                if start == 0:
                    seed = -1
                break


def pack_documents(texts: DataFrame, text: str, tokenizer: str, end_id: int = 1, window: int = 2048, shard_tokens: int = 1 << 20) -> DataFrame:
    """Pieces of all ``texts`` in sequences of ``window`` tokens: every column but the text, and for each piece
    ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    A text is its ids by the tokenizer file, then ``end_id``; null counts as
    empty.  Full windows of long texts are sequences of their own.  The rests
    go to shards of about ``shard_tokens`` tokens, by a key that related texts
    tend to share, and each shard packs its own with an inverted index of the
    whole texts, whose different tokens before the rests count too.  Given
    columns with a name of the result are replaced; equal rows are packed each.
    """
    stage = Stage(texts.sparkSession)
    own = {"start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", text}
    kept = [c for c in texts.columns if c not in own]
    given = texts.select(F.struct(F.lit(0).alias("_"), *[texts[c] for c in kept]).alias("row"), texts[text].cast("string").alias("text"))
    rows = stage.write(token_rows(given, tokenizer, end_id, window).withColumn("at", F.monotonically_increasing_id()), "tokens")
    size = F.length("rest") / 4 + F.length("ahead") / 8 + 1
    n, total = rows.agg(F.count("*"), F.sum(size)).first()
    counts = document_counts(rows)
    idf = np.where(counts > 0, np.log(np.maximum((n - counts + 0.5) / (counts + 0.5), 1.0)), 0.0)
    shared = texts.sparkSession.sparkContext.broadcast(idf)
    parted = even_parts(rows.drop("row").withColumn("size", size), "key", "size", "at", total or 0, int((total or 0) // shard_tokens) + 1)

    def pack(key: tuple, b: pd.DataFrame) -> pd.DataFrame:
        b = b.sort_values(["key", "at"])
        rests = [np.frombuffer(r, "<u4") for r in b["rest"]]
        index = LexicalIndex([term_counts(r, a) for r, a in zip(b["rest"], b["ahead"], strict=True)], shared.value)
        at, tokens = b["at"].to_numpy(), b["tokens"].to_numpy()
        first = (int(key[0]) << 44) + (int(key[1]) << 24)
        out = [(at[d], tokens[d] - len(rests[d]) + s, n, zlib.crc32(rests[d][s : s + n].tobytes()), first + q, o) for d, s, n, q, o in pack_shard(rests, index, window)]
        q = out[-1][4] + 1 if out else first
        for i, full in zip(at, b["full"], strict=True):
            for k, crc in enumerate(full):
                out.append((i, k * window, window, crc, q, 0))
                q += 1
        return pd.DataFrame(out, columns=["at", "start", "length", "ids_crc32", "sequence_id", "offset"])

    pieces = parted.groupBy("range", "part").applyInPandas(pack, PIECES)
    names = rows.select("at", "row", F.col("tokens").alias("doc_tokens"))
    return pieces.join(names, "at").select(*[F.col("row")[c].alias(c) for c in kept], "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
