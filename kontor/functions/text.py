"""Encoding damage and comparison keys for free text.

Mojibake here means UTF-8 bytes read back as Latin-1: every byte becomes one character U+0000..U+00FF, so
``Jäger`` turns into ``JÃ¤ger``.  It is undone when a value consists only of such characters and their
bytes form valid UTF-8 that differs from the value; clean text such as ``Jäger`` or ``Łukasz`` is kept.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.functions.space import ALL_SPACES, ASCII_SPACES

LATIN1_ONLY = r"(?s)^[\x{00}-\x{FF}]*\z"
# Two characters whose bytes start a letter in UTF-8.  All such damage holds them, and clean text hardly ever.
SPLIT_LETTER = r"[\x{C2}-\x{F4}][\x{80}-\x{BF}]"

# German letters folded to two-letter spellings before other diacritics are dropped.
GERMAN_FOLDS = [("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")]
# The same umlauts as a letter and a combining mark; all other combining marks are dropped.
SPLIT_UMLAUTS = [(f"{letter}\u0308", f"{letter}e") for letter in "aou"]
COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))
# Letters whose base letter has no Unicode decomposition.
EXTRA_BASE_LETTERS = {"ł": "l", "đ": "d", "ø": "o", "ħ": "h", "ı": "i", "ŧ": "t", "ŀ": "l", "ð": "d"}


def _diacritic_table() -> tuple[str, str]:
    """Lower-case Latin letters U+00C0..U+024F and U+1E00..U+1EFF with a diacritic -> their ASCII base letter."""
    src, dst = [], []
    for cp in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        if ch != ch.lower() or ch in "äöüß":
            continue
        base = EXTRA_BASE_LETTERS.get(ch)
        if base is None:
            decomposed = unicodedata.normalize("NFD", ch)
            if len(decomposed) > 1 and decomposed[0].isascii() and decomposed[0].isalpha():
                base = decomposed[0]
        if base:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


DIACRITIC_FROM, DIACRITIC_TO = _diacritic_table()


def to_mojibake(col: Column) -> Column:
    """The text whose characters are the bytes of the value's UTF-8 encoding."""
    return F.decode(F.encode(col, "UTF-8"), "ISO-8859-1")


def is_ascii(col: Column) -> Column:
    """Most values are, and need none of the work on other letters."""
    return F.octet_length(col) == F.char_length(col)


def repair_mojibake(col: Column) -> Column:
    """Undo ``to_mojibake``; values that are not such damage stay unchanged."""
    raw = F.when(col.rlike(LATIN1_ONLY), F.encode(col, "ISO-8859-1").cast("string"))
    return F.when(~is_ascii(col) & col.rlike(SPLIT_LETTER) & F.is_valid_utf8(raw), raw).otherwise(col)


def fold_text(col: Column) -> Column:
    """Case, umlauts, other diacritics, hyphens and white space folded away.

    ``repair_mojibake`` first, then lower case, ä ö ü ß -> ae oe ue ss, other diacritics -> base letter,
    '-' -> ' ', white-space runs -> one space, trimmed.  NULL stays NULL; '' stays ''.
    """
    # Most values are ASCII with single spaces at most, and need no search for runs.
    untidy = reduce(Column.__or__, [F.contains(col, F.lit(s)) for s in ["  ", " -", "- ", "--", *ASCII_SPACES[1:]]])
    out = F.lower(repair_mojibake(col))
    for letter, spelled in GERMAN_FOLDS + SPLIT_UMLAUTS:
        out = F.replace(out, F.lit(letter), F.lit(spelled))
    # Characters without a counterpart, the combining marks, are dropped.
    out = F.translate(out, DIACRITIC_FROM + "-" + ALL_SPACES + COMBINING_MARKS, DIACRITIC_TO + " " * (1 + len(ALL_SPACES)))
    return F.trim(F.when(is_ascii(col) & ~untidy, F.replace(F.lower(col), F.lit("-"), F.lit(" ")))
                  .otherwise(F.regexp_replace(out, " {2,}", " ")))


def street_key(col: Column) -> Column:
    """``fold_text`` with the suffixes ``strasse`` and ``str.`` of every word written ``str``."""
    return F.regexp_replace(fold_text(col), r"(?:strasse|str\.)(?= |\z)", "str")
