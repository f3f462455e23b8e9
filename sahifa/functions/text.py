"""Text expressions for cleaning, tokenizing and normalizing article strings."""

from __future__ import annotations

from pyspark.sql import Column, functions as F



def trim_spaces(value: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs, newlines and no-break spaces stay."""
    return F.trim(value)


def space_word_count(content: Column) -> Column:
    """One plus the number of U+0020 characters: the pieces of a split on one space.

    Empty text counts 1 and two adjacent spaces add a piece, exactly as a split
    on a single space does, but without building the array.
    """
    return (F.char_length(content) - F.char_length(F.replace(content, F.lit(" "), F.lit(""))) + 1).cast("int")


def prefix_chars(content: Column, max_chars: int) -> Column:
    """The first ``max_chars`` code points."""
    return F.substring(content, 1, max_chars)


# Runs of characters that are not letters, marks or digits: the gaps between tokens.
TOKEN_GAP_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters, marks and digits, in order.

    Splitting on the gaps gives the same tokens as extracting the runs, and is
    cheaper; a gap at either end leaves an empty piece, which is dropped.
    """
    return F.filter(F.split(text, TOKEN_GAP_PATTERN), lambda t: t != "")


# Arabic spelling normalization for headline grouping: hamza-carrying alefs map
# to bare alef, alef maksura to yeh, teh marbuta to heh.
ALEF_VARIANTS = "أإآ"
ARABIC_FOLD_FROM = ALEF_VARIANTS + "ىة"
ARABIC_FOLD_TO = "ااا" + "يه"

# Arabic diacritics (U+064B to U+065F and superscript alef U+0670) and tatweel (U+0640).
ARABIC_DIACRITICS_CLASS = "[\\x{064B}-\\x{065F}\\x{0670}\\x{0640}]"

# Headlines flagged as breaking news start with this word and a colon.
BREAKING_PREFIX = "عاجل:"


def fold_arabic_letters(text: Column) -> Column:
    """Text in lower case without diacritics and tatweel, its letter variants mapped to one letter."""
    t = F.regexp_replace(text, ARABIC_DIACRITICS_CLASS, "")
    return F.lower(F.translate(t, ARABIC_FOLD_FROM, ARABIC_FOLD_TO))


def normalize_arabic_name(name: Column) -> Column:
    """Folded letters with single spaces, so that spellings of one name compare equal."""
    t = F.regexp_replace(fold_arabic_letters(name), "[\\s\\x{00A0}\\x{2000}-\\x{200A}\\x{202F}\\x{205F}\\x{3000}\\x{1680}\\x{0085}\\x{2028}\\x{2029}]+", " ")
    return F.trim(t)


def normalize_arabic_title(title: Column) -> Column:
    """Fold spelling variants so the same headline from different feeds compares equal."""
    return F.regexp_replace(normalize_arabic_name(title), "^" + BREAKING_PREFIX + " ?", "")
