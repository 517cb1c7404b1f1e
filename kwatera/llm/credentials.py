"""Secrets in texts: fixed patterns, and credentials in several parts that only count together.

A user name, a short password or a host is nothing to report on its own.  Such
weak parts are joined by position: what lies within reach of its counterparts,
in the same paragraph, belongs to one credential and is reported.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of the fixed patterns, then those of the parts of a credential.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
#: Whole runs only: a run starts where no such character is before it.
_HEX = re.compile(r"[0-9a-f]{16,}")

_VALUE = r"""["']?\x20*[:=]\x20*["']?([^\s"',;]{3,})"""
#: Weak parts: named values, and values whose form gives them away.
_WEAK = {
    "identifier": re.compile(rf"\b(?i:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id|(?:access_?)?key_?id){_VALUE}|\b((?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{{16,32}})\b"),
    "secret": re.compile(rf"\b(?i:pass(?:word|wd|phrase)?|pwd|(?:client_?|shared_?)?secret|(?:access_?|private_?|api_?)?key|token|pin){_VALUE}|(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{{32,}}={{0,2}})(?![A-Za-z0-9+/])"),
    "endpoint": re.compile(rf"\b(?i:host(?:_?name)?|endpoint|server|(?:base_?)?url){_VALUE}|\b((?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s\"'<>]+)"),
}
#: What must lie within reach of a weak part.
_NEEDS = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}
_PARAGRAPH = re.compile(r"\n[\t\r ]*\n")

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of all matches of the fixed patterns, by start and then kind as in ``KINDS``."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return _ordered(found)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def linked_parts(text: str, base: list[Span], reach: int) -> list[Span]:
    """Weak parts that have all their counterparts within ``reach`` characters in their paragraph.

    Pattern matches count as counterparts: an access key as identifier, the
    others as secrets.  Parts that overlap a match are left to it.
    """
    strong = {"identifier": [s for s in base if s[2] == "access"], "secret": [s for s in base if s[2] != "access"], "endpoint": []}
    parts, weak = {}, {}
    for role, pattern in _WEAK.items():
        found = [(m.start(m.lastindex), m.end(m.lastindex), role) for m in pattern.finditer(text)]
        weak[role] = _apart(found, base)
        parts[role] = np.array(sorted(s[:2] for s in [*strong[role], *weak[role]]), np.int64).reshape(-1, 2)
        if role != "endpoint" and not len(parts[role]):
            return []  # no credential without an identifier and a secret
    breaks = np.array([-1, *(m.start() for m in _PARAGRAPH.finditer(text)), len(text)])
    linked = []
    for role, spans in weak.items():
        if not spans:
            continue
        at = np.array([s[:2] for s in spans])
        scope = np.searchsorted(breaks, at[:, 0], "right")
        low, high = np.maximum(at[:, 0] - reach, breaks[scope - 1]), np.minimum(at[:, 1] + reach, breaks[scope])
        together = np.ones(len(at), bool)
        for other in _NEEDS[role]:
            starts = parts[other][:, 0]
            together &= np.searchsorted(starts, high) > np.searchsorted(starts, low)
        linked += [s for s, ok in zip(spans, together, strict=True) if ok]
    return linked


def _apart(spans: list[Span], base: list[Span]) -> list[Span]:
    """The spans that overlap none of ``base``."""
    if not base or not spans:
        return spans
    starts = np.array([s[0] for s in base])
    ends = np.maximum.accumulate([s[1] for s in base])
    before = np.searchsorted(starts, [s[1] for s in spans])  # those that start before the span ends
    return [s for s, k in zip(spans, before, strict=True) if not k or ends[k - 1] <= s[0]]


def find_credentials(texts: DataFrame, text: str, reach: int = 300) -> DataFrame:
    """``texts`` with ``base`` and ``spans``: arrays of (start, end, kind), in code points with exclusive ends.

    ``base`` holds the pattern matches: assigned passwords and tokens, access
    keys and long hexadecimal runs.  ``spans`` holds these and the weak parts
    of credentials: identifiers and secrets that occur together, and endpoints
    near both.  Null and empty texts have none; columns named ``base`` or
    ``spans`` are replaced.
    """
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())]))
    named = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]

    @F.pandas_udf(T.StructType([T.StructField("base", span), T.StructField("spans", span)]))
    def find(values: pd.Series) -> pd.DataFrame:
        base = [pattern_spans(v or "") for v in values]
        every = [_ordered([*b, *linked_parts(v or "", b, reach)]) for v, b in zip(values, base, strict=True)]
        return pd.DataFrame({"base": [named(b) for b in base], "spans": [named(s) for s in every]})

    found = texts.withColumn("_found", find(F.col(text).cast("string")))
    return found.withColumns({"base": F.col("_found.base"), "spans": F.col("_found.spans")}).drop("_found")
