"""Personal data in texts: fixed patterns, and a skip-chain random field that carries their labels to related tokens."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Starts only where a run of digits starts: the matches are the same, and a very long number is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Tokens that can be part of personal data: those with a digit or an at sign.
_TOKEN = re.compile(r"(?<![^\s,;:<>\"'=()\[\]])[^\s,;:<>\"'=()\[\]0-9@]*+[0-9@][^\s,;:<>\"'=()\[\]]*+")

#: Features of each token.
FEATURES = 10

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        v = int(d) * (1 + k % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of all matches of the fixed patterns, by start and then kind as in ``KINDS``."""
    found: list[Span] = []
    free = 0
    at = text.find("@")
    while at >= 0:  # the local part reaches back from the sign, at most to the previous match
        local, domain = at, _DOMAIN.match(text, at)
        if domain:
            while local > free and _LOCAL_CHAR[ord(text[local - 1]) & 0x7F] and text[local - 1] < "\x80":
                local -= 1
            if local < at:
                free = domain.end()
                found.append((local, free, "email"))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        parts = [x.lstrip("0") or "0" for x in m[0].split(".")]
        if all(len(x) <= 3 and int(x) <= 255 for x in parts):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


_LOCAL_CHAR = [bool(_LOCAL.match(chr(c))) for c in range(128)]


@dataclass
class TokenGraph:
    """Tokens of one text that may be personal data, their observed labels and the links between them."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray  # index in KINDS plus 1; 0: no pattern covers the token
    chain: np.ndarray  # pairs of tokens next to each other
    skip: np.ndarray  # pairs of tokens that are equal or alike, at any distance


def token_graph(text: str, base: list[Span]) -> TokenGraph:
    spans = [(m.start(), m.end()) for m in _TOKEN.finditer(text)]
    labels, k = np.zeros(len(spans), np.int64), 0
    for i, (start, end) in enumerate(spans):
        while k < len(base) and base[k][1] <= start:
            k += 1
        if k < len(base) and base[k][0] < end:
            labels[i] = KINDS.index(base[k][2]) + 1
    rows, last = [], defaultdict(list)
    skip = set()
    for i, (start, end) in enumerate(spans):
        token = text[start:end].strip(".-!?*$%&#").lower()
        digits = re.sub(r"[^0-9]", "", token)
        before = text[max(0, start - 2) : start]
        rows.append((1.0, len(digits) >= 4, len(digits) >= 7, len(digits) >= 12, "@" in token, token.count(".") >= 3, token[:1] == "+", "-" in token, before[-1:] in "=\"'", len(digits) == len(token)))
        # each token is tied to the previous one of the same text, digits or name: a chain, not all pairs
        for name in {token, digits if len(digits) >= 6 else "", digits[-7:] if len(digits) >= 7 else "", token.partition("@")[0] if "@" in token else ""} - {""}:
            if len(name) >= 6:
                if last[name]:
                    skip.add((last[name][-1], i))
                last[name].append(i)
    near = [(i, i + 1) for i in range(len(spans) - 1) if spans[i + 1][0] - spans[i][1] <= 2]
    pairs = lambda p: np.array(sorted(p), np.int64).reshape(-1, 2)
    return TokenGraph(spans, np.array(rows, float).reshape(len(spans), FEATURES), labels, pairs(near), pairs(skip))


@dataclass
class FieldModel:
    unary: np.ndarray  # features x labels
    chain: np.ndarray  # labels x labels
    skip: np.ndarray


def fit_field(graphs: list[TokenGraph], steps: int = 300, rate: float = 0.5) -> FieldModel:
    """Weights that maximise the pseudo-likelihood of the observed labels: each token given its neighbours' labels."""
    k = len(KINDS) + 1
    x, y, near, far, base = [], [], [], [], 0
    for g in graphs:
        n = len(g.labels)
        around = [np.zeros((n, k)), np.zeros((n, k))]
        for to, pairs in zip(around, (g.chain, g.skip), strict=True):
            for a, b in ((0, 1), (1, 0)):
                np.add.at(to, (pairs[:, a], g.labels[pairs[:, b]]), 1)
        x.append(g.features), y.append(g.labels), near.append(around[0]), far.append(around[1])
        base += n
    if not base:
        return FieldModel(np.zeros((FEATURES, k)), np.zeros((k, k)), np.zeros((k, k)))
    x, y, near, far = np.concatenate(x), np.concatenate(y), np.concatenate(near), np.concatenate(far)
    m = FieldModel(np.zeros((x.shape[1], k)), np.zeros((k, k)), 0.5 * np.eye(k))
    for _ in range(steps):
        p = _softmax(x @ m.unary + near @ m.chain + far @ m.skip)
        p[np.arange(len(y)), y] -= 1
        for w, f in ((m.unary, x), (m.chain, near), (m.skip, far)):
            w -= rate * (f.T @ p / len(y) + 1e-4 * w)
    m.chain, m.skip = (m.chain + m.chain.T) / 2, (m.skip + m.skip.T) / 2
    return m


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def token_beliefs(g: TokenGraph, m: FieldModel, rounds: int = 10) -> np.ndarray:
    """Label chances of each token after loopy message passing; tokens inside pattern matches keep their label."""
    own = g.features @ m.unary
    fixed = g.labels > 0
    own[fixed] = -50.0
    own[fixed, g.labels[fixed]] = 0.0
    pairs = np.concatenate([g.chain, g.skip])
    if not len(pairs):
        return _softmax(own)
    weights = np.exp(np.concatenate([np.repeat(m.chain[None], len(g.chain), 0), np.repeat(m.skip[None], len(g.skip), 0)]))
    source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    weights = np.concatenate([weights, weights.transpose(0, 2, 1)])
    back = np.concatenate([np.arange(len(pairs)) + len(pairs), np.arange(len(pairs))])
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(rounds):
        total = own.copy()
        np.add.at(total, target, messages)
        sent = np.einsum("ei,eij->ej", _softmax(total[source] - messages[back]), weights)
        new = np.log(sent / sent.sum(1, keepdims=True) + 1e-12)
        if np.abs(new - messages).max() < 1e-3:
            break
        messages = 0.5 * messages + 0.5 * new
    total = own.copy()
    np.add.at(total, target, messages)
    return _softmax(total)


def all_spans(text: str, model: FieldModel, least: float = 0.8) -> tuple[list[Span], list[Span]]:
    """The pattern matches of a text, and these with the further tokens whose label has a chance of ``least``."""
    base = pattern_spans(text)
    graph = token_graph(text, base)
    if not graph.spans:
        return base, base  # nothing to label
    chance = token_beliefs(graph, model)
    more = []
    for (start, end), p, observed in zip(graph.spans, chance, graph.labels, strict=True):
        if not observed and p.argmax() and p.max() >= least:
            more.append((start, end, KINDS[p.argmax() - 1]))
    return base, sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))


def fit_on_texts(texts: DataFrame, id_col: str, text: str, sample: int = 4000) -> FieldModel:
    """Fit the field to at most ``sample`` texts that have an at sign or a plus sign, drawn by a hash of the id.

    The pattern matches serve as labels, so no annotated text is needed.
    """
    drawn = texts.where(F.col(text).rlike("[@+]")).select(F.xxhash64(id_col, F.lit(9)).alias("h"), F.col(text).alias("t"))
    rows = drawn.where(F.pmod("h", F.lit(max(1, texts.count() // (4 * sample)))) == 0).orderBy("h", "t").limit(sample).toPandas()
    return fit_field([token_graph(t, pattern_spans(t)) for t in rows.t])


def find_personal_data(texts: DataFrame, text: str, model: FieldModel) -> DataFrame:
    """``texts`` with ``base`` and ``spans``: arrays of (start, end, kind), in code points with exclusive ends.

    ``base`` holds the pattern matches, ``spans`` these and what the field adds.
    Null and empty texts have none.
    """
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())]))

    @F.pandas_udf(T.StructType([T.StructField("base", span), T.StructField("spans", span)]))
    def find(values: pd.Series) -> pd.DataFrame:
        found = [all_spans(v or "", model) for v in values]
        named = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
        return pd.DataFrame({"base": [named(f[0]) for f in found], "spans": [named(f[1]) for f in found]})

    return texts.withColumn("_found", find(F.col(text).cast("string"))).withColumns({"base": F.col("_found.base"), "spans": F.col("_found.spans")}).drop("_found")


def mask_personal_data(texts: DataFrame, text: str, model: FieldModel) -> DataFrame:
    """``texts`` with every span of personal data replaced by its kind in angle brackets; null stays null."""

    @F.pandas_udf(T.StringType())
    def mask(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else _masked(v, all_spans(v, model)[1]))

    return texts.withColumn(text, mask(F.col(text).cast("string")))


def _masked(text: str, spans: list[Span]) -> str:
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])
