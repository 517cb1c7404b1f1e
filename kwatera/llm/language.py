"""Language of a text by character models: interpolated Kneser-Ney, one model for each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwatera.llm.words import chunks

#: Characters in the longest run that a model knows.
ORDER = 4
_BITS = 16


#: No character from here on is a letter.
_LETTERS_END = 0x40000


def _letters() -> np.ndarray:
    """For each character its lower-case letter in 16 bits, never 0, or 0 for characters that are no letters."""
    out = np.zeros(_LETTERS_END + 1, np.uint64)
    for c in range(_LETTERS_END):
        if chr(c).isalpha():
            out[c] = ord(chr(c).lower()[0]) & 0xFFFF or 1
    return out


_LETTER = _letters()


def character_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the ORDER characters that end at each letter or word end, and the offset of each text's first code.

    Between words stands one blank.  A code holds 16 bits for each character,
    the last in the lowest; letters beyond the basic plane share the codes of others.
    """
    joined = "\n\n".join(texts) + "\n\n"
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    letters = _LETTER[np.minimum(points, _LETTERS_END)]
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0  # the blank after a word
    ends = np.cumsum([len(t) + 2 for t in texts])
    offsets = np.concatenate([[0], np.cumsum(kept)[ends - 1]])
    chars = letters[kept]
    codes, shifted = chars.copy(), chars
    for k in range(1, ORDER):
        shifted = np.concatenate([np.zeros(1, np.uint64), shifted[:-1]])
        codes |= shifted << np.uint64(_BITS * k)
    return codes, offsets


@dataclass
class LanguageModels:
    """Character-run codes in sorted arrays, with a row of log chances, one for each language, per known run.

    ``tables[k]`` holds runs of k + 1 characters.  A run that no language has
    falls back to the next shorter one at the cost ``backoff`` of its context.
    """

    languages: list[str]
    runs: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    scale: float = 1.0
    limits: np.ndarray | None = None  # highest cross-entropy that is accepted, by language

    def log_chances(self, codes: np.ndarray) -> np.ndarray:
        """Log chance of the last character of each run given those before it, by language."""
        out = np.full((len(codes), len(self.languages)), np.log(1e-6))
        open_rows, cost = np.arange(len(codes)), np.zeros((len(codes), len(self.languages)))
        for k in reversed(range(len(self.runs))):
            own = codes[open_rows] & _mask(k + 1)
            at, hit = _find(self.runs[k], own)
            out[open_rows[hit]] = self.chances[k][at[hit]] + cost[open_rows[hit]]
            open_rows, own = open_rows[~hit], own[~hit]
            if k:
                at, hit = _find(self.contexts[k], own >> np.uint64(_BITS))
                cost[open_rows[hit]] += self.backoff[k][at[hit]]
        out[open_rows] += cost[open_rows]
        return out


def _mask(n: int) -> np.uint64:
    return np.uint64((1 << (_BITS * n)) - 1)


def _find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return at, table[at] == codes


def count_runs(texts: DataFrame, text: str, language: str) -> DataFrame:
    """``language``, ``run`` and ``n``: how often each run of ORDER characters occurs in all texts of a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, rows in b.groupby("language"):
                for _, part in chunks(rows["text"].tolist()):
                    place, runs = pd.factorize(character_runs(part)[0])
                    yield pd.DataFrame({"language": name, "run": runs.view(np.int64), "n": np.bincount(place, minlength=len(runs))})

    rows = texts.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).where("language is not null and text is not null")
    return rows.mapInPandas(count, "language string, run long, n long").groupBy("language", "run").agg(F.sum("n").alias("n"))


def fit_language_models(texts: DataFrame, text: str, language: str) -> LanguageModels | None:
    """Models of all languages in the column ``language``, from the counts over every text.

    A model keeps all runs of its language, also those seen once or twice, from
    which the discounts come.  Driver and tasks hold the models whole, so their
    memory must grow with the number of different runs.  None without any
    labelled letters.
    """
    found = count_runs(texts, text, language).toPandas()
    if found.empty:
        return None
    languages = sorted(found.language.unique())
    models = [_kneser_ney(g.run.to_numpy().view(np.uint64), g.n.to_numpy(float)) for _, g in sorted(found.groupby("language"), key=lambda x: x[0])]
    out = LanguageModels(languages, [], [], [], [])
    for k in range(ORDER):
        runs = np.unique(np.concatenate([m[k][0] for m in models]))
        contexts = np.unique(np.concatenate([m[k][2] for m in models]))
        back = np.zeros((len(contexts), len(models)))
        chance = np.full((len(runs), len(models)), np.log(1e-6))
        for j, m in enumerate(models):
            back[np.searchsorted(contexts, m[k][2]), j] = np.log(m[k][3])
            if k:  # runs of other languages fall back to this language's shorter run
                at, hit = _find(out.runs[k - 1], runs & _mask(k))
                shorter = np.where(hit, out.chances[k - 1][at, j], np.log(1e-6))
                at, hit = _find(contexts, runs >> np.uint64(_BITS))
                chance[:, j] = shorter + np.where(hit, back[at, j], 0.0)
            chance[np.searchsorted(runs, m[k][0]), j] = np.log(m[k][1])
        out.runs.append(runs), out.chances.append(chance), out.contexts.append(contexts), out.backoff.append(back)
    return out


def _kneser_ney(runs: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of 1 to ORDER characters: codes, chances, contexts and the share that each context leaves to shorter runs.

    The longest runs count occurrences, all shorter ones the different
    characters that stand before them.
    """
    levels = [(runs, n)]
    for k in range(ORDER - 1, 0, -1):
        shorter, at = np.unique(levels[0][0] & _mask(k), return_inverse=True)
        levels.insert(0, (shorter, np.bincount(at).astype(float)))
    out = []
    for k, (codes, count) in enumerate(levels):
        ones, twos = (count == 1).sum(), (count == 2).sum()
        discount = min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.9)
        contexts, at = np.unique(codes >> np.uint64(_BITS) if k else np.zeros(len(codes), np.uint64), return_inverse=True)
        total, kinds = np.bincount(at, count), np.bincount(at)
        left = discount * kinds / total
        below = 1e-4 if not k else out[-1][1][np.searchsorted(out[-1][0], codes & _mask(k))]
        out.append((codes, (count - discount) / total[at] + left[at] * below, contexts, left))
    return out


def cross_entropies(texts: list[str], models: LanguageModels) -> np.ndarray:
    """Mean negative log chance of a text's letters and word ends under each language; not a number without letters."""
    out = np.full((len(texts), len(models.languages)), np.nan)
    for first, part in chunks(texts):
        codes, offsets = character_runs(part)
        if not len(codes):
            continue
        place, distinct = pd.factorize(codes)
        logs = models.log_chances(distinct)
        full = np.flatnonzero(np.diff(offsets))
        for j in range(logs.shape[1]):
            out[first + full, j] = -np.add.reduceat(logs[place, j], offsets[full]) / np.diff(offsets)[full]
    return out


def calibrate(models: LanguageModels, texts: DataFrame, text: str, language: str, sample: int = 4000, rejected: float = 0.002) -> LanguageModels:
    """Set the scale of the score and the highest accepted cross-entropy from about ``sample`` labelled texts.

    The texts are drawn at random, as many of each language where it has so many.
    A language accepts all but the share ``rejected`` of its own texts.
    """
    known = texts.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).where("language is not null and text is not null")
    held = known.groupBy("language").agg(F.count("*").alias("held"))
    share = max(sample / len(models.languages), 20)
    rows = known.join(F.broadcast(held), "language").where(F.rand(7) * F.col("held") < share).select("language", "text").toPandas()
    found = cross_entropies(rows.text.tolist(), models)
    has_letters = ~np.isnan(found[:, 0])
    found, names = found[has_letters], rows.language[has_letters].to_numpy()
    truth = np.searchsorted(models.languages, names)
    best = (np.inf, 1.0)
    for scale in (1, 2, 4, 8, 16, 32, 64):
        chance = _chances(found, scale)[np.arange(len(found)), truth]
        best = min(best, (-np.log(np.maximum(chance, 1e-4)).mean(), scale)) if len(found) else best
    models.scale = best[1]
    models.limits = np.array([np.quantile(found[truth == j, j], 1 - rejected) * 1.1 if (truth == j).any() else np.inf for j in range(len(models.languages))])
    return models


def _chances(entropies: np.ndarray, scale: float) -> np.ndarray:
    weight = np.exp(-scale * (entropies - entropies.min(axis=1, keepdims=True)))
    return weight / weight.sum(axis=1, keepdims=True)


def identify_language(texts: DataFrame, text: str, models: LanguageModels | None) -> DataFrame:
    """``texts`` with ``lang_pred``, ``score`` (its chance, 0 to 1) and ``accepted``.

    The language with the lowest cross-entropy for each letter wins; it is not
    accepted if the text is less likely than nearly all texts of that language.
    Texts without letters, null ones too, are ``und`` with score 0.
    """
    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])

    @F.pandas_udf(schema)
    def of(values: pd.Series) -> pd.DataFrame:
        n = len(values)
        out = pd.DataFrame({"lang_pred": ["und"] * n, "score": np.zeros(n), "accepted": np.zeros(n, bool)})
        if models is None:
            return out
        found = cross_entropies([v or "" for v in values], models)
        rows = np.flatnonzero(~np.isnan(found[:, 0]))
        if len(rows):
            best = found[rows].argmin(axis=1)
            out.loc[rows, "lang_pred"] = np.array(models.languages, object)[best]
            out.loc[rows, "score"] = _chances(found[rows], models.scale).max(axis=1)
            out.loc[rows, "accepted"] = found[rows, best] <= models.limits[best] if models.limits is not None else True
        return out

    return texts.withColumn("_found", of(F.col(text).cast("string"))).withColumns({c: F.col(f"_found.{c}") for c in schema.names}).drop("_found")
