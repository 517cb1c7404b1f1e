"""Document fingerprints from the terms of a middle frequency band (I-Match); DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms are known by codes of this many bits, so the lexicon is a bitmap of fixed size.
CODE_BITS = 21
#: Each scale splits the lexicon at random into so many subsets, of which the first SUBSETS are hashed.
#: Short texts fill the subsets of the first scale, long texts those of the last.
SCALES = (32, 256, 2048)
SUBSETS = 24


def term_codes(text: Column) -> Column:
    """Codes of the distinct lower-case terms (runs of letters and digits) of a text; none for null."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 64 - CODE_BITS)))


def lexicon(texts: DataFrame, text: str, least: float = 0.001, most: float = 0.05) -> Column:
    """The terms that occur in ``least`` to ``most`` of all texts, as a constant bitmap over their codes.

    The counts cover every row; a term must occur in two texts at least.  The
    bitmap has 2^CODE_BITS bits at any input size.
    """
    codes = texts.select(F.explode(term_codes(F.col(text))).alias("code")).groupBy("code").agg(F.count("*").alias("df"))
    n = texts.count()
    band = codes.where(F.col("df").between(max(2, least * n), max(2, most * n)))
    bits = band.groupBy(F.shiftright("code", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits")
    )
    words = [0] * (1 << (CODE_BITS - 6))
    for r in bits.collect():
        words[r["at"]] = r["bits"]
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")


def fingerprint(text: Column, words: Column) -> Column:
    """Array of one hash (1 to 65535) for each lexicon subset, 0 for subsets without a term of the text.

    ``words`` is what ``lexicon`` returns.  The last element hashes all terms if
    the text has none in the lexicon and is 0 otherwise.  Word order, repeats,
    case and punctuation do not count; null is like an empty text.
    """
    word = lambda c: F.get(words, F.shiftright(c, 6).cast("int"))
    in_band = lambda c: F.call_function("getbit", word(c), c.bitwiseAND(F.lit(63)).cast("int")) == 1
    short = lambda a: (F.pmod(F.xxhash64(a), F.lit(65535)) + 1).cast("int")

    def of_scale(known: Column, scale: int) -> Column:
        # a second hash, so that the subset does not follow from the bits of the bitmap's order
        tagged = F.transform(known, lambda c: F.struct(F.pmod(F.xxhash64(c, F.lit(scale)), F.lit(scale)).alias("s"), c.alias("c")))
        drawn = F.filter(tagged, lambda t: t["s"] < SUBSETS)

        def hashed(own: Column) -> Column:
            return F.when(F.size(own) == 0, 0).otherwise(short(own))

        return _let(drawn, lambda d: F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda j: _let(F.filter(d, lambda t: t["s"] == j), hashed)))

    def of_terms(codes: Column, known: Column) -> Column:
        alone = F.when(F.size(known) == 0, short(codes)).otherwise(0)
        return F.concat(*[of_scale(known, s) for s in SCALES], F.array(alone))

    return _let(F.sort_array(term_codes(text)), lambda codes: _let(F.filter(codes, in_band), lambda known: of_terms(codes, known)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of agreeing subsets among those filled in either fingerprint, at the scale that tells most; 0 to 1."""
    def at(k: int) -> Column:
        x, y = (F.slice(c, k * SUBSETS + 1, SUBSETS) for c in (a, b))
        pairs = F.zip_with(x, y, lambda p, q: F.when((p == 0) & (q == 0), 0).when(p == q, 1001).otherwise(1))
        total = F.aggregate(pairs, F.lit(0), lambda s, v: s + v)
        filled, same = total % 1000, F.floor(total / 1000)
        return F.when(filled > 0, same / F.greatest(filled, F.lit(6)))

    same_terms = F.when(a == b, 1.0).otherwise(0.0)
    return F.greatest(same_terms, *[F.coalesce(at(k), F.lit(0.0)) for k in range(len(SCALES))]).cast("double")


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, four digits for each subset."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.lower(F.hex(v)), 4, "0")), "")
