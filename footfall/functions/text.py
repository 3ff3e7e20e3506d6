"""String column expressions: identifiers, sentinels and place names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from place names: hyphen, ! @ # $ % ^ & * + ? _ = , . / : ( ) { } ' and digits.
PLACE_NAME_DELETIONS = r"[\-!@#$%^&*+?_=,./0-9:(){}']"

# Place-name tokens blanked after casing (exact, case-sensitive matches).
PLACE_STOP_WORDS = (
    "afb ap balance beach boro cbd city county fl heights hts in industrial mall manor "
    "neighbors pa park place township twp village"
).split()

# Runs of white space: Unicode white space plus the four ASCII separator controls.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# The sentinel string that stands for a missing value in raw records, and the fill value.
SENTINEL = "None"
MISSING = "NA"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_characters(c: Column | str, pattern: str = PLACE_NAME_DELETIONS) -> Column:
    """Delete every character matching ``pattern``; nothing is put in its place."""
    return F.regexp_replace(col_of(c), pattern, "")


def sentence_case(c: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest (not ``initcap``)."""
    s = col_of(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(s.substr(F.lit(2), F.length(s))))


def blank_stop_words(c: Column | str, words: Iterable[str] = PLACE_STOP_WORDS) -> Column:
    """Split on white space, drop empty tokens, blank exact stop-word matches, rejoin with single spaces and trim."""
    stop = F.array(*[F.lit(w) for w in words])
    tokens = F.filter(F.split(col_of(c), WHITESPACE_RUN), lambda t: t != "")
    kept = F.transform(tokens, lambda t: F.when(F.array_contains(stop, t), F.lit("")).otherwise(t))
    return F.trim(F.array_join(kept, " "))


def normalize_place_name(c: Column | str, words: Iterable[str] = PLACE_STOP_WORDS) -> Column:
    """Canonical city name: delete punctuation and digits, sentence-case, blank stop words, trim.

    The steps run in this order, so casing precedes trimming: a value that starts with a space
    after deletion comes out all lower-case, and a capitalised first word always survives.
    """
    return blank_stop_words(sentence_case(strip_characters(c)), words)


def lowercase(c: Column | str) -> Column:
    return F.lower(col_of(c))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values by ``mapping``; other values and NULL pass through."""
    s = col_of(c)
    out = s
    for old, new in mapping.items():
        out = F.when(s == F.lit(old), F.lit(new)).otherwise(out)
    return out


def sentinel_or_null_to(c: Column | str, fill: str = MISSING, sentinel: str = SENTINEL) -> Column:
    """Map NULL and the exact, case-sensitive sentinel string to ``fill``."""
    s = col_of(c)
    return F.when(s.isNull() | (s == F.lit(sentinel)), F.lit(fill)).otherwise(s)


def split_list(c: Column | str, sep: str = ",") -> Column:
    """Split a packed list at every separator, keeping spaces and empty pieces."""
    return F.split(col_of(c), sep)


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.size(F.filter(F.split(col_of(c), WHITESPACE_RUN), lambda t: t != ""))


def trimmed_pieces(c: Column | str, sep: str = ",") -> Column:
    """Split at ``sep``, trim white space around each piece and drop empty pieces."""
    pieces = F.transform(F.split(col_of(c), sep), lambda p: F.regexp_replace(p, r"^(?U)\s+|(?U)\s+$", ""))
    return F.filter(pieces, lambda p: p != "")
