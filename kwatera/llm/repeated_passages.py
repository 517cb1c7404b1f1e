"""Removal of passages that an earlier document already has, byte for byte.

A window of ``WINDOW`` bytes is a repeat if the same bytes also start in a
document with a smaller id.  To find all repeats without a row for each byte,
the search runs in two steps over blocks of documents in id order.  The
smallest hash among the short runs of a window is the same wherever the window
occurs, and neighbouring windows mostly share it: they form a turn.  Blocks
first exchange these smallest hashes, each with a hash of the turn's windows.  A
turn that an earlier block has too is a repeat as a whole.  Only where different
turns share a smallest hash, as at the ends of a repeated passage, windows are
exchanged by their own hash, each from the first block that has the turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwatera.llm.ranges import range_of, splitters
from kwatera.llm.scratch import Stage
from kwatera.llm.words import distinct, mix

WINDOW, RUN = 50, 24
#: Bytes that are hashed at once: their hashes stay in the processor's cache.
SLICE = 1 << 16
#: Blocks that a task holds at once.
BLOCKS_HELD = 4
#: Hashes of a bucket that are compared at once.
HASHES_HELD = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257))
_BLOCK = "block long, ids array<long>, sizes array<long>, data binary"


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _joined(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> np.ndarray:
    """Hashes of runs of ``size_a + size_b`` bytes from those of their two parts."""
    n = max(min(len(a), len(b) - size_a), 0)
    out = a[:n] * _power(size_b)
    out += b[size_a : size_a + n]
    return out


def _lowest_hashes(data: np.ndarray) -> np.ndarray:
    """For each start of a window in ``data``, the smallest hash of its runs of RUN bytes."""
    with np.errstate(over="ignore"):
        h = _BYTE[data]
        for n in (1, 2, 4):
            h = _joined(h, h, n, n)
        low = _joined(_joined(h, h, 8, 8), h, 16, 8)
    span, have = WINDOW - RUN + 1, 1
    while 2 * have <= span:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    return np.minimum(low[: len(low) - span + have], low[span - have :])


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """For each start of a window in ``data``, the hash of the window."""
    with np.errstate(over="ignore"):
        two = h = _joined(_BYTE[data], _BYTE[data], 1, 1)
        for n in (2, 4, 8):
            h = _joined(h, h, n, n)
        return _joined(_joined(h, h, 16, 16), _joined(h, two, 16, 2), 32, 18)


def _by_slice(data: np.ndarray, starts: np.ndarray, hashes: Callable[[np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
    """``hashes`` at the sorted ``starts``, for one slice of the data after the other."""
    edges = np.searchsorted(starts, np.arange(0, len(data) + SLICE, SLICE, starts.dtype))
    for k, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if low < high:
            yield hashes(data[k * SLICE : (k + 1) * SLICE + WINDOW - 1])[starts[low:high] - k * SLICE]


class Block:
    """Documents in id order as one run of bytes, and the windows that lie within one document.

    Hashes are made for a slice of the bytes at a time, and kept only where
    the smallest hash of a window changes.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, data: bytes):
        self.ids, self.sizes = np.asarray(ids), np.asarray(sizes, np.int64)
        self.data = np.frombuffer(data, np.uint8)
        self.ends = np.cumsum(self.sizes)
        inside = np.zeros(len(self.data) + 1, np.int8)
        first = self.ends - self.sizes
        long = self.sizes >= WINDOW
        np.add.at(inside, first[long], 1)
        np.add.at(inside, self.ends[long] - WINDOW + 1, -1)
        np.cumsum(inside, dtype=np.int8, out=inside)
        slices = range(0, len(self.data), SLICE)
        self.starts = np.concatenate([np.zeros(0, np.int32), *[(np.flatnonzero(inside[k : k + SLICE]) + k).astype(np.int32) for k in slices]])
        # neighbouring windows mostly share their smallest hash; where starts leap, another document begins
        turns, lows, sums, done, last = [], [], [], 0, None
        both = lambda data: np.stack([_lowest_hashes(data), _window_hashes(data)], axis=1)
        for low, whole in (h.T for h in _by_slice(self.data, self.starts, both)):
            turn = np.append(low[0] != last, low[1:] != low[:-1])
            turn |= np.diff(self.starts[done : done + len(low)], prepend=self.starts[done - 1] if done else -2) > 1
            at = np.flatnonzero(turn)
            part = np.add.reduceat(mix(whole), at if turn[0] else np.append(0, at))
            if not turn[0]:  # the slice begins within a turn
                sums[-1][-1] += part[0]
            sums.append(part[0 if turn[0] else 1 :])
            turns.append(at + done)
            lows.append(low[at])
            done, last = done + len(low), low[-1]
            if not len(at):
                sums[-2:] = sums[-2:-1]
        joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        self.turns = joined(turns, np.int64)
        self.low = mix(joined(lows, np.uint64))
        self.content = (joined(sums, np.uint64) >> np.uint64(32)).astype(np.uint32)

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the windows at the sorted ``starts``."""
        return np.concatenate([np.zeros(0, np.uint64), *_by_slice(self.data, starts, _window_hashes)])

    def kinds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Smallest hash and content of the distinct turns, by smallest hash, and which of them each turn is."""
        order = np.lexsort((self.content, self.low))
        low, content = self.low[order], self.content[order]
        new = np.ones(len(order), bool)
        new[1:] = (low[1:] != low[:-1]) | (content[1:] != content[:-1])
        kind = np.empty(len(order), np.int64)
        kind[order] = np.cumsum(new) - 1
        return low[new], content[new], kind

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of all windows in the turns that the flags ``chosen`` name."""
        return self.starts[np.repeat(chosen, np.diff(np.append(self.turns, len(self.starts))))]

    def document(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, starts, side="right")

    def repeated_here(self) -> np.ndarray:
        """Whether each turn's smallest hash occurs in several documents of this block."""
        doc = self.document(self.starts[self.turns])
        order = np.argsort(self.low, kind="stable")
        low, doc = self.low[order], doc[order]
        group = np.cumsum(np.append(True, low[1:] != low[:-1])[: len(low)]) - 1
        ends = np.flatnonzero(np.append(low[1:] != low[:-1], True)[: len(low)])
        out = np.zeros(len(low), bool)
        out[order] = (doc[np.append(0, ends[:-1] + 1)] != doc[ends])[group] if len(low) else False
        return out


def _to_buckets(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Where the sorted ``hashes`` of each bucket stand; a bucket is an equal range of values."""
    edges = np.searchsorted(hashes, [np.uint64(((k << 64) + buckets - 1) // buckets) for k in range(1, buckets)])
    for k, (low, high) in enumerate(zip(np.append(0, edges), np.append(edges, len(hashes)), strict=True)):
        if low < high:
            yield k, slice(int(low), int(high))


def _packed(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(values: np.ndarray, buckets: int, packed: dict[int, bytes]) -> np.ndarray:
    """The flags of sorted values, put together from those of their buckets."""
    parts = [np.unpackbits(np.frombuffer(packed[k], np.uint8), count=at.stop - at.start) for k, at in _to_buckets(values, buckets)]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).astype(bool)


def _planes(values: np.ndarray) -> bytes:
    """Sorted integers by byte position: the high bytes hardly change and compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _by_value(parts: list[np.ndarray]) -> Iterator[list[slice]]:
    """Where the sorted hashes of each part stand, for one range of values after the other."""
    count = sum(map(len, parts)) // HASHES_HELD + 1
    low, high = min(int(p[0]) for p in parts), max(int(p[-1]) for p in parts)
    bounds = np.array([low + (high - low) * k // count for k in range(1, count)], np.uint64)
    edges = [[0, *np.searchsorted(p, bounds).tolist(), len(p)] for p in parts]
    for k in range(count):
        yield [slice(e[k], e[k + 1]) for e in edges]


def _deal_out(flags: np.ndarray, parts: list[np.ndarray], at: list[slice]) -> None:
    """Put consecutive flags into each part's slice."""
    done = 0
    for part, k in zip(parts, at, strict=True):
        part[k] = flags[done : done + k.stop - k.start]
        done += k.stop - k.start


def _known_turns(lows: list[np.ndarray], contents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the turns of consecutive blocks: whether an earlier block has the turn, and whether its windows must be compared."""
    low, content = np.concatenate(lows), np.concatenate(contents)
    ends = np.cumsum([len(p) for p in lows])
    turn = mix(low + content)
    order = np.argsort(turn, kind="stable")  # equal turns stay in the order of their blocks
    known, compare = np.zeros(len(low), bool), np.zeros(len(low), bool)
    known[order[1:]] = turn[order[1:]] == turn[order[:-1]]
    firsts = np.flatnonzero(~known)
    if len(firsts):
        firsts = firsts[np.argsort(low[firsts], kind="stable")]
        new = np.append(True, low[firsts[1:]] != low[firsts[:-1]])
        begin = np.flatnonzero(new)
        block = np.searchsorted(ends, firsts, side="right")
        several = block[begin] != block[np.append(begin[1:], len(firsts)) - 1]
        compare[firsts] = several[np.cumsum(new) - 1]
    return known, compare


def _known_windows(hashes: list[np.ndarray]) -> np.ndarray:
    """Flags of the windows of consecutive blocks that an earlier block has."""
    every = np.concatenate(hashes)
    order = np.argsort(every, kind="stable")  # equal hashes stay in the order of their blocks
    known = np.zeros(len(every), bool)
    known[order[1:]] = every[order[1:]] == every[order[:-1]]
    return known


def _blocks(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows in order of ``range`` and ``id`` as blocks of about ``most_bytes``; equal ids stay in one block."""
    held: list[tuple[int, bytes]] = []
    at, count, size = None, 0, 0

    def block() -> pa.RecordBatch:
        number = (at << 32) + count
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([[i for i, _ in held]], pa.list_(pa.int64())), pa.array([[len(t) for _, t in held]], pa.list_(pa.int64())), pa.array([b"".join(t for _, t in held)], pa.binary())],
            names=["block", "ids", "sizes", "data"],
        )

    for b in batches:
        for r, i, text in zip(b.column("range").to_pylist(), b.column("id").to_pylist(), b.column("text"), strict=True):
            text = text.as_py() or b""
            if held and (r != at or size + len(text) > most_bytes and i != held[-1][0]):
                yield block()
                count, held, size = count + 1 if r == at else 0, [], 0
            at = r
            held.append((i, text))
            size += len(text)
    if held:
        yield block()


def remove_repeats(texts: DataFrame, id_col: str, text: str, block_bytes: int = 1 << 21, bucket_bytes: int = 1 << 25) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` for every row of ``texts``.

    Every byte that lies in a window of 50 bytes which also starts in a text
    with a smaller id is removed; ``n_spans`` counts the removed runs and
    ``kept`` holds the other bytes (UTF-8).  Windows are those of the given
    texts, not of what is left of them.  Texts under 50 bytes stay whole, null
    is like an empty text, rows with equal ids do not count as earlier than
    each other, and rows with null ids are left out.
    """
    stage = Stage(texts.sparkSession)
    rows = texts.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    sized = rows.select("id", F.length("text").alias("size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    bounds = splitters(sized, "id", F.col("size"), total, min(total // (4 * block_bytes) + 1, 4096))
    ordered = rows.withColumn("range", range_of(F.col("id"), bounds)).repartition("range").sortWithinPartitions("range", "id")
    blocks = stage.write(ordered.mapInArrow(lambda b: _blocks(b, block_bytes), _BLOCK), "blocks")
    buckets = total // bucket_bytes + 1

    def send_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                low, content, _ = Block(r.ids, r.sizes, r.data).kinds()
                parts = [(r.block, k, _planes(low[at]), content[at].tobytes()) for k, at in _to_buckets(low, buckets)]
                yield pd.DataFrame(parts, columns=["block", "bucket", "hashes", "content"])

    def judge_turns(b: pd.DataFrame) -> pd.DataFrame:
        """Flags of each block's turns: ``known`` if an earlier block has the turn, ``open`` if its windows must be compared."""
        b = b.sort_values("block")
        lows, contents = [_values(h) for h in b["hashes"]], [np.frombuffer(c, np.uint32) for c in b["content"]]
        known, compare = ([np.zeros(len(p), bool) for p in lows] for _ in range(2))
        for at in _by_value(lows):
            found = _known_turns([p[k] for p, k in zip(lows, at, strict=True)], [c[k] for c, k in zip(contents, at, strict=True)])
            _deal_out(found[0], known, at)
            _deal_out(found[1], compare, at)
        return pd.DataFrame({"block": b["block"].to_numpy(), "bucket": b["bucket"].to_numpy(), "known": [_packed(p) for p in known], "open": [_packed(p) for p in compare]})

    turns = blocks.mapInPandas(send_turns, "block long, bucket long, hashes binary, content binary")
    judged = turns.groupBy("bucket").applyInPandas(judge_turns, "block long, bucket long, known binary, open binary")
    judged = stage.write(judged, "turns", rows_per_batch=BLOCKS_HELD)

    def of_turns(block: Block, f: pd.DataFrame, name: str) -> np.ndarray:
        low, _, kind = block.kinds()
        return _flags(low, buckets, dict(zip(f["bucket"], f[name], strict=True)))[kind]

    def send_windows(b: pd.DataFrame, f: pd.DataFrame) -> pd.DataFrame:
        found = []
        for r in b.itertuples():
            block = Block(r.ids, r.sizes, r.data)
            own = distinct(mix(block.hashes(block.windows(of_turns(block, f, "open")))))
            found += [(r.block, k, _planes(own[at])) for k, at in _to_buckets(own, buckets)]
        return pd.DataFrame(found, columns=["block", "bucket", "hashes"])

    def judge_windows(b: pd.DataFrame) -> pd.DataFrame:
        """Flags of each block's windows that a block before it has."""
        b = b.sort_values("block")
        own = [_values(h) for h in b["hashes"]]
        known = [np.zeros(len(p), bool) for p in own]
        for at in _by_value(own):
            _deal_out(_known_windows([p[k] for p, k in zip(own, at, strict=True)]), known, at)
        return pd.DataFrame({"block": b["block"].to_numpy(), "bucket": b["bucket"].to_numpy(), "known": [_packed(p) for p in known]})

    by_block = blocks.groupBy("block")
    windows = by_block.cogroup(judged.groupBy("block")).applyInPandas(send_windows, "block long, bucket long, hashes binary")
    earlier = stage.write(windows.groupBy("bucket").applyInPandas(judge_windows, "block long, bucket long, known binary"), "windows")

    def clean(b: pd.DataFrame, f: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in b.itertuples():
            block = Block(r.ids, r.sizes, r.data)
            first, second = f[f.step == 1], f[f.step == 2]
            hit = np.zeros(len(block.data), bool)
            hit[block.windows(of_turns(block, first, "known"))] = True
            across = block.windows(of_turns(block, first, "open"))
            if len(across):
                values, which = np.unique(mix(block.hashes(across)), return_inverse=True)
                hit[across[_flags(values, buckets, dict(zip(second["bucket"], second["known"], strict=True)))[which]]] = True
                del values, which
            here = block.windows(block.repeated_here())
            if len(here):
                _, at, of = np.unique(block.hashes(here), return_index=True, return_inverse=True)
                doc = block.ids[block.document(here)]
                hit[here[doc > doc[at[of]]]] = True
                del at, of, doc
            out += _kept(block, hit)
        return pd.DataFrame(out, columns=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    both = judged.withColumn("step", F.lit(1)).unionByName(earlier.withColumn("step", F.lit(2)), allowMissingColumns=True)
    result = f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary"
    return by_block.cogroup(both.groupBy("block")).applyInPandas(clean, result)


def _kept(block: Block, repeats: np.ndarray) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Rows of the result, by flags of the bytes where a repeated window starts."""
    change = repeats.astype(np.int8)
    change[WINDOW:] -= repeats[:-WINDOW]
    gone = np.cumsum(change, dtype=np.int8) > 0
    for i, size, end in zip(block.ids, block.sizes, block.ends, strict=True):
        own = gone[end - size : end]
        yield int(i), int(size), int(own.sum()), int(np.count_nonzero(np.diff(own, prepend=False) & own)), block.data[end - size : end][~own].tobytes()
