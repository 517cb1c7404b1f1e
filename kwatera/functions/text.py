"""Text expressions: Unicode white space, accent folding and HTML stripping.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as ECMAScript's \s defines it: ASCII blanks and line breaks plus
# the Unicode space separators, line/paragraph separators and the byte-order mark.
# Java's \s only covers the ASCII part, so the class is spelled out.
WS = (
    r"[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
)

# Letters without a canonical decomposition that still read as a base letter
# with a mark, mapped to that letter.
_UNDECOMPOSABLE = {"ł": "l", "đ": "d", "ø": "o", "ħ": "h", "ŧ": "t", "ı": "i", "ŀ": "l"}


def _fold_table() -> tuple[str, str]:
    """Build the lower-case accent-stripping map by rule from Unicode data.

    Every lower-case or caseless letter of Latin-1 Supplement, Latin
    Extended-A/B and Latin Extended Additional whose canonical decomposition
    starts with an ASCII letter maps to that letter.
    """
    src, dst = [], []
    for lo, hi in ((0x00C0, 0x024F), (0x1E00, 0x1EFF)):
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch.lower() != ch:
                continue
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base)
    for k, v in _UNDECOMPOSABLE.items():
        if k not in src:
            src.append(k)
            dst.append(v)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()


def fold(c: Column) -> Column:
    """Lower-case and strip diacritics ('Łódź' -> 'lodz'); blanks are kept as they are."""
    return F.translate(F.lower(c), FOLD_FROM, FOLD_TO)


def trim_ws(c: Column) -> Column:
    """Trim Unicode white space (ECMAScript's notion) from both ends."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def _decode_decimal_entities(s: Column) -> Column:
    """Replace each '&#<digits>;' by its code point; above U+10FFFF by one blank.

    The text is split around the entities and the decoded characters are
    zipped back in between, so each row is handled in one pass.
    """
    parts = F.split(s, "&#[0-9]+;", -1)
    codes = F.regexp_extract_all(s, F.lit("&#([0-9]+);"), 1)

    def decode(code: Column) -> Column:
        digits = F.regexp_replace(code, "^0+(?=[0-9])", "")
        cp = F.when(F.length(digits) <= 7, digits.cast("int"))
        return F.when(cp <= 0x10FFFF, F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")).otherwise(
            F.lit(" ")
        )

    chars = F.transform(codes, decode)
    joined = F.array_join(F.zip_with(parts, chars, lambda p, ch: F.concat(p, F.coalesce(ch, F.lit("")))), "")
    return F.when(s.contains("&#"), joined).otherwise(s)


def strip_html(c: Column) -> Column:
    """Plain text from an HTML fragment; NULL when nothing is left.

    Order matters: tags become one
    blank; decimal entities become characters; the named entities amp, lt,
    gt, quot and nbsp are decoded in a single pass (any case, no rescan, so
    '&amp;lt;' gives '&lt;') and any other letters-only entity becomes a
    blank; runs of white space collapse to one blank; the ends are trimmed.
    Hex entities and names with digits ('&sup2;') stay as written.
    """
    s = F.regexp_replace(c, "<[^>]*>", " ")
    s = _decode_decimal_entities(s)
    # Single pass over named entities: others first, then lt/gt/quot, amp last,
    # so no replacement can form a new entity that a later step would decode.
    s = F.regexp_replace(s, "(?i)&(?!(?:amp|lt|gt|quot);)[a-z]+;", " ")
    s = F.regexp_replace(s, "(?i)&lt;", "<")
    s = F.regexp_replace(s, "(?i)&gt;", ">")
    s = F.regexp_replace(s, "(?i)&quot;", '"')
    s = F.regexp_replace(s, "(?i)&amp;", "&")
    s = F.trim(F.regexp_replace(s, f"{WS}+", " "))
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(F.nullif(s, F.lit("")))


def with_plain_text(df, src: str, out: str):
    """``df`` plus ``out`` = strip_html(``src``), computed in stages.

    Same rules as ``strip_html``; each intermediate text is its own column, so
    the optimiser keeps it as a separate projection and evaluates it once per
    row instead of once per reference.
    """
    c = F.col(src)
    d = df.withColumn("_h1", F.regexp_replace(c, "<[^>]*>", " "))
    d = d.withColumn("_h2", _decode_decimal_entities(F.col("_h1")))
    s = F.regexp_replace(F.col("_h2"), "(?i)&(?!(?:amp|lt|gt|quot);)[a-z]+;", " ")
    s = F.regexp_replace(s, "(?i)&lt;", "<")
    s = F.regexp_replace(s, "(?i)&gt;", ">")
    s = F.regexp_replace(s, "(?i)&quot;", '"')
    s = F.regexp_replace(s, "(?i)&amp;", "&")
    d = d.withColumn("_h3", F.trim(F.regexp_replace(s, f"{WS}+", " ")))
    d = d.withColumn(out, F.when(c.isNull() | (c == "") | (F.col("_h3") == ""), F.lit(None).cast("string")).otherwise(F.col("_h3")))
    return d.drop("_h1", "_h2", "_h3")


def like_literal_backslash(q: Column) -> Column:
    """Make a user's text usable as a LIKE pattern where only '%' and '_' are wildcards."""
    return F.regexp_replace(q, r"\\", r"\\\\")
