"""Web archives: records written as compressed members, and a reader that salvages what damage has left."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(number: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response, or without the payload itself a revisit of the record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.0",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{number}>",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url)}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: <urn:record:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, number: str, url: str, payload: str, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` to archive files below the new ``folder``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest ``number`` holds the payload and the others revisit it.
    A null payload is empty, a null url too; rows with a null number, which
    could not be referred to, are an error.  Equal rows are written each.

    Each record is a gzip member of its own.  Spark's text writer puts one byte
    after each value, so the last byte of a member, which is zero for members
    under 16 MiB, is left to it; larger ones are followed by an empty member.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(number).cast("long").alias("n"), F.coalesce(F.col(url).cast("string"), F.lit("")).alias("url"), body.alias("body"))
    rows = rows.withColumn("n", F.coalesce("n", F.raise_error(F.lit("a record needs a number")).cast("long"))).withColumn("sha", F.sha1("body"))
    full = rows.select("n", F.sha1("body").alias("sha"), F.length("body").alias("size")).where(F.col("size") >= least_bytes)
    rows = rows.join(full.groupBy("sha").agg(F.max("n").alias("response")), "sha", "left")

    @F.pandas_udf(T.BinaryType())
    def member(n: pd.Series, url: pd.Series, body: pd.Series, response: pd.Series) -> pd.Series:
        out = []
        for i, u, b, r in zip(n, url, body, response, strict=True):
            packed = gzip.compress(record_bytes(i, u, bytes(b), None if pd.isna(r) or r == i else int(r)), 6, mtime=0)
            out.append((packed if packed[-1] == 0 else packed + _EMPTY_MEMBER)[:-1])
        return pd.Series(out)

    rows.select(member("n", "url", "body", "response").cast("string").alias("value")).write.option("lineSep", "\0").text(folder)


@dataclass
class Found:
    """A record, or a gap: bytes of an archive that no valid record covers."""

    offset: int
    length: int
    reason: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_bytes: int = 0


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``; its checksum is verified."""
    unpack, out, pos = zlib.decompressobj(31), [], at
    while not unpack.eof:
        piece = data[pos : pos + 65536]
        if not piece:
            raise ValueError("member cut off")
        out.append(unpack.decompress(piece))
        pos += len(piece)
    return b"".join(out), pos - len(unpack.unused_data)


def _before_damage(data: bytes, at: int) -> bytes:
    """What can be unpacked of the damaged member at ``at``."""
    unpack, out = zlib.decompressobj(31), []
    for pos in range(at, len(data), 65536):
        piece, before = data[pos : pos + 65536], unpack.copy()
        try:
            out.append(unpack.decompress(piece))
        except zlib.error:
            with suppress(zlib.error):  # byte by byte, to get all up to the damage
                for k in range(len(piece)):
                    out.append(before.decompress(piece[k : k + 1]))
            break
    return b"".join(out)


def _packed_end(data: bytes, at: int, size: int) -> int:
    """Where the first ``size`` unpacked bytes of the member at ``at`` end; the last one is left, as damage may follow it."""
    unpack, size = zlib.decompressobj(31), size - 1
    while size > 0:
        piece = data[at : at + 65536]
        size -= len(unpack.decompress(piece, size))
        at += len(piece) - len(unpack.unconsumed_tail)
    return at


def _records(content: bytes) -> tuple[list[Found], int]:
    """Valid records of an unpacked member with the gaps before and between them, and the end of the last record."""
    found, end, at, reason = [], 0, 0, ""
    while at < len(content):
        try:
            record, after = _record(content, at)
        except ValueError as e:
            reason = reason or str(e)
            following = _VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
            continue
        if reason:
            found.append(Found(end, at - end, reason))
        found.append(record)
        at = end = after
        reason = ""
    return found, end


def _record(data: bytes, at: int) -> tuple[Found, int]:
    """The uncompressed record at ``at`` and its end; raises ValueError if any check fails."""
    stop = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at) or stop < 0:
        raise ValueError("no record header")
    lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise ValueError("no content length")
    end = stop + 4 + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    block = data[stop + 4 : end]
    payload, size = block, len(block)
    if "msgtype=response" in headers.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length: *([0-9]+)", http)
        size = int(stated[1]) if stated else len(payload)
    for name, content in (("warc-block-digest", block), ("warc-payload-digest", payload)):
        kind, _, digest = headers.get(name, "").partition(":")
        if kind.lower() == "sha1" and (name != "warc-payload-digest" or headers.get("warc-type") != "revisit") and digest != payload_digest(content):
            raise ValueError(f"{name} differs")
    return Found(at, end + 4 - at, None, headers, payload, size), end + 4


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of an archive, compressed or not, and the gaps between them.

    Where a member or record fails a check, the search goes on at the next
    member or version line behind its start, until one passes.  Of a member
    with several records, those that pass are kept, also if the member is cut
    off or damaged.  Records and gaps within a member have its place in the
    archive; of a damaged one, it reaches to the end of the last valid record.
    """
    at, gap, reason = 0, None, ""
    while at < len(data):
        why = ""
        try:
            if data.startswith(b"\x1f\x8b", at):
                try:
                    content, end = _member(data, at)
                except (ValueError, zlib.error) as e:
                    content, end, why = _before_damage(data, at), 0, str(e)
                found, last = _records(content)
                if not found and (content or why):
                    raise ValueError(why or "no valid record")
                if why:
                    end = _packed_end(data, at, last)
                elif last < len(content):
                    found.append(Found(0, 0, "no valid record at the end"))
                for f in found:
                    f.offset, f.length = at, end - at
            else:
                record, end = _record(data, at)
                found = [record]
        except ValueError as e:
            if gap is None:
                gap, reason = at, str(e)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield Found(gap, at - gap, reason)
            gap = None
        yield from found
        at = end
        if why and at < len(data):  # what follows the last valid record of a damaged member
            gap, reason = at, why
            following = _START.search(data, at)
            at = following.start() if following else len(data)
    if gap is not None:
        yield Found(gap, len(data) - gap, reason)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all archive files in ``folder``.

    Columns: ``path``, ``offset`` and ``length`` in the file; ``gap``, for gaps
    the failed check and null for records; and of records ``number``,
    ``record_type``, ``url``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` (of the full payload for revisits too) and ``payload``.
    A file is read whole by one task, so it must fit there; an empty file gives
    no rows.
    """
    schema = "path string, offset long, length long, gap string, number long, record_type string, url string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    names = [x.split()[0] for x in schema.split(", ")]

    def number(value: str | None) -> int | None:
        m = re.fullmatch(r"<urn:record:(-?[0-9]+)>", value or "")
        return int(m[1]) if m else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, data in zip(b["path"], b["content"], strict=True):
                rows, held = [], 0
                for f in salvage(bytes(data)):
                    h = f.headers
                    record = [number(h.get("warc-record-id")), h.get("warc-type"), h.get("warc-target-uri"), number(h.get("warc-refers-to")), h.get("warc-payload-digest", "").partition(":")[2] or None, f.payload_bytes, f.payload if with_payload else None]
                    rows.append([path, f.offset, f.length, f.reason, *(record if f.reason is None else [None] * 7)])
                    held += len(f.payload) * with_payload
                    if held > 1 << 23 or len(rows) >= 10_000:
                        yield _frame(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _frame(rows, names)

    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", "content").mapInPandas(read, schema)


def _frame(rows: list[list], names: list[str]) -> pd.DataFrame:
    whole = {"number", "refers_to", "payload_bytes", "offset", "length"}
    return pd.DataFrame({c: pd.array([r[i] for r in rows], "Int64") if c in whole else pd.Series([r[i] for r in rows], dtype=object) for i, c in enumerate(names)})
