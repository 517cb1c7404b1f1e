"""Text quality learned from trusted positive documents and unlabelled ones.

A model of this kind needs no negative examples.  It minimises the
non-negative unbiased risk: the loss of positives as positive, plus the loss of
unlabelled documents as negative, less the part of it that positives among them
cause; the class prior says how many those are.  That difference cannot be
negative for a true risk, so steps that drive it below zero are undone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwatera.llm.words import chunks, hashed_words

FEATURES = (
    "words",
    "word_length",
    "upper",
    "digits",
    "signs",
    "rare_signs",
    "distinct_words",
    "top_word",
    "repeated_next",
    "repeated_lines",
    "words_a_line",
    "signs_apart",
)
_UPPER, _DIGIT, _SIGN, _RARE, _SPACE = (np.zeros(256, bool) for _ in range(5))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_SPACE[[9, 10, 13, 32]] = True
_SIGN[33:127] = True
_SIGN[48:58] = _SIGN[65:91] = _SIGN[97:123] = False
_RARE[:] = _SIGN
_RARE[[ord(c) for c in ".,;:'\"()-?"]] = False


def text_features(texts: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` for each text: shares of characters, words and lines, not what the words say."""
    out = np.zeros((len(texts), len(FEATURES)))
    for first, part in chunks(texts):
        words, offsets = hashed_words(part)
        for i, text in enumerate(part):
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            own = words[offsets[i] : offsets[i + 1]]
            if not len(data):
                continue
            n, size = max(len(own), 1), len(data)
            kinds = np.bincount(data, minlength=256)
            space = _SPACE[data]
            alone = _SIGN[data[1:-1]] & space[:-2] & space[2:] if size > 2 else np.zeros(0)
            seen = np.unique(own, return_counts=True)[1] if len(own) else np.ones(1)
            lines = [x for x in text.split("\n") if x.strip()]
            out[first + i] = (
                np.log1p(len(own)),
                (size - kinds[_SPACE].sum()) / n,
                kinds[_UPPER].sum() / size,
                kinds[_DIGIT].sum() / size,
                kinds[_SIGN].sum() / n,
                kinds[_RARE].sum() / n,
                len(seen) / n**0.8,
                seen.max() / (n + 20),
                np.count_nonzero(own[1:] == own[:-1]) / n,
                1 - len(set(lines)) / max(len(lines), 1),
                np.log1p(n / max(len(lines), 1)),
                alone.sum() / n,
            )
    return out


@dataclass
class QualityModel:
    """Sum of one weight for each feature's interval, turned into a probability."""

    cuts: np.ndarray  # features x inner cuts
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def intervals(self, features: np.ndarray) -> np.ndarray:
        """One column for each interval of each feature: how far the value lies in it, 0 to 1."""
        low, high = self.cuts[:, :-1], self.cuts[:, 1:]
        return np.clip((features[:, :, None] - low) / np.maximum(high - low, 1e-9), 0, 1).reshape(len(features), -1)

    def margin(self, features: np.ndarray) -> np.ndarray:
        return self.intervals(features) @ self.weights + self.bias

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.margin(features) + self.shift, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05) -> QualityModel:
    """Minimise the non-negative risk of a model over features of trusted positives and of unlabelled texts."""
    spread = np.concatenate([positive, unlabelled])
    cuts = np.quantile(spread, [0, 0.01, 0.03, 0.1, 0.3, 0.7, 0.9, 0.97, 0.99, 1], axis=0).T
    model = QualityModel(cuts, np.zeros(cuts.shape[0] * (cuts.shape[1] - 1)), 0.0)
    p, u = model.intervals(positive), model.intervals(unlabelled)
    first, second = np.zeros(len(model.weights) + 1), np.zeros(len(model.weights) + 1)
    for step in range(1, steps + 1):
        at_p, at_u = (1 / (1 + np.exp(-np.clip(x @ model.weights + model.bias, -30, 30))) for x in (p, u))
        as_negative = np.logaddexp(0, u @ model.weights + model.bias).mean() - prior * np.logaddexp(0, p @ model.weights + model.bias).mean()
        to_p, to_u, neg_p = (at_p - 1) / len(p), at_u / len(u), at_p / len(p)
        negative = np.append(u.T @ to_u - prior * (p.T @ neg_p), to_u.sum() - prior * neg_p.sum())
        slope = np.append(prior * (p.T @ to_p), prior * to_p.sum()) + negative if as_negative >= 0 else -negative
        slope[:-1] += 1e-4 * model.weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        model.weights, model.bias = model.weights - move[:-1], model.bias - move[-1]
    return model


def calibrate(model: QualityModel, features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit scale and shift of the model's margins to labelled texts; unchanged if they are all of one class."""
    if good.all() or not good.any():
        return model
    margin = model.margin(features)
    wide = max(margin.std(), 1e-6)
    x, y = np.stack([margin / wide, np.ones(len(margin))], 1), good.astype(float)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (q * (1 - q))[:, None]).T @ x / len(x) + np.diag([1e-3, 1e-3])
        w -= np.linalg.solve(hessian, x.T @ (q - y) / len(x) + 1e-3 * w)
    if w[0] > 0:
        model.scale, model.shift = w[0] / wide, w[1]
    return model


def fit_quality_model(texts: DataFrame, id_col: str, text: str, labels: DataFrame, good: str, sample: int = 20_000) -> QualityModel | None:
    """Learn from ``texts`` and ``labels`` (``id_col`` and ``good``, 1 or 0).

    The positives are texts labelled 1, the unlabelled ones any texts; of each, at
    most ``sample`` are read, drawn by a hash of the id.  The class prior is the
    share of 1 among all labels, which also calibrate the score.  Null labels
    and ids do not count.  None if no text is labelled 1.
    """
    draw = lambda df: df.orderBy(F.xxhash64(id_col, F.lit(3)), id_col).limit(sample)
    labels = labels.where(F.col(good).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(good).cast("int").alias("good"))
    counts = labels.agg(F.sum("good"), F.count("*")).first()
    if not counts[0]:
        return None
    known = draw(labels.where("good = 1").dropDuplicates([id_col])).unionByName(draw(labels.where("good = 0").dropDuplicates([id_col])))
    any_ids = draw(texts.where(F.col(id_col).isNotNull()).select(id_col)).distinct().withColumn("any", F.lit(True))
    drawn = known.join(any_ids, id_col, "full")
    rows = texts.select(id_col, text).join(F.broadcast(drawn), id_col)
    schema = T.StructType([T.StructField("good", T.IntegerType()), T.StructField("any", T.BooleanType()), *[T.StructField(f, T.DoubleType()) for f in FEATURES]])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.concat([b[["good", "any"]].reset_index(drop=True), pd.DataFrame(text_features(list(b[text])), columns=list(FEATURES))], axis=1)

    found = rows.select("good", "any", text).mapInPandas(measure, schema).toPandas()
    x, is_good = found[list(FEATURES)].to_numpy(), (found.good == 1).to_numpy()
    if not is_good.any():
        return None
    model = fit_positive_unlabelled(x[is_good], x[found["any"].notna().to_numpy()], counts[0] / counts[1])
    known_rows = found.good.notna().to_numpy()
    return calibrate(model, x[known_rows], is_good[known_rows])


def score_quality(texts: DataFrame, text: str, model: QualityModel | None, score: str = "score") -> DataFrame:
    """``texts`` with the chance that a text is good; null and empty texts are scored as texts without words.

    Without a model every text scores 0.5.  A column already named ``score`` is replaced.
    """

    @F.pandas_udf(T.DoubleType())
    def of(values: pd.Series) -> pd.Series:
        features = text_features([v or "" for v in values])
        return pd.Series(np.full(len(values), 0.5) if model is None else model.score(features))

    return texts.withColumn(score, of(F.col(text)))
