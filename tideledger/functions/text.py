"""String functions with support for all Unicode whitespace, not just the ASCII space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, in code point order.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lower-case free text for comparison."""
    return F.lower(strip(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only whitespace; null for null input."""
    return F.rlike(text, F.lit(rf"^{_PADDING_PATTERN}\z"))


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise the empty string."""
    return F.regexp_extract(
        text, rf"^{_PADDING_PATTERN}({pattern}){_PADDING_PATTERN}\z", 1
    )


def last_word(text: Column | str) -> Column:
    """Return the last word, splitting on ASCII whitespace; null if the text is empty or ends in it."""
    return F.regexp_substr(text, F.lit(r"(?<!\S)\S++\z"))


def words(text: Column | str) -> Column:
    """Split the text into alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]++"), 0)


def character_ngrams(text: Column | str, length: int) -> Column:
    """Return the text's distinct character n-grams, each ``length`` code points long."""
    # The first lookahead prevents an n-gram from starting in the middle of a surrogate pair.
    ngram_pattern = rf"(?s)(?![\uDC00-\uDFFF])(?=(.{{{length}}}))"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(ngram_pattern), 1))
