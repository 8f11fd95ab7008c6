"""Normalization of person and boat identifiers, and deterministic surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideledger.functions.text import normalize_text, last_word, strip, words

# Matches A@B.C, where each part is non-empty and has no '@' or whitespace. The pattern never
# backtracks, so long free text in the contact field is matched in linear time.
_EMAIL_PATTERN = r"^[^@\s]++@[^@\s][^@\s.]*+\.[^@\s]++\z"
_NAME_SUFFIXES = ["jr", "sr", "ii", "iii"]


def is_email(contact: Column | str) -> Column:
    """Check whether the trimmed contact is exactly one email address."""
    return F.contains(contact, F.lit("@")) & strip(contact).rlike(_EMAIL_PATTERN)


def contact_email(contact: Column | str) -> Column:
    """Return the trimmed, lower-cased contact if it is an email, otherwise null."""
    return F.when(is_email(contact), normalize_text(contact))


def contact_phone(contact: Column | str) -> Column:
    """Extract the contact's ASCII digits, which may give an empty string; null for an email."""
    return F.when(is_email(contact), None).otherwise(
        F.regexp_replace(contact, r"\D+", "")
    )


def normalize_hull_id(hull_id: Column | str) -> Column:
    """Keep only the ASCII letters and digits of a hull id and upper-case them."""
    return F.upper(F.regexp_replace(hull_id, r"\P{Alnum}+", ""))


def name_key(name: Column | str) -> Column:
    """Build a match key from a trimmed name's last word and first initial: 'Ann Lee' and 'A. LEE' give 'lee_a'."""
    return F.concat(
        F.lower(last_word(name)), F.lit("_"), F.lower(F.substring(name, 1, 1))
    )


def name_words(name: Column | str) -> Column:
    """Tokenize a name into lower-case words, given name first, dropping trailing notes and suffixes like 'Jr.'."""
    without_notes = F.regexp_replace(F.lower(name), r"(?s)\s(?:--|\().*", "")
    given_name_first = F.regexp_replace(without_notes, r"(?s)^([^,]*+),(.*)", "$2 $1")
    return F.array_except(words(given_name_first), F.lit(_NAME_SUFFIXES))


def surrogate_key(*parts: Column | str) -> Column:
    """Return the hex MD5 of the string parts joined by '|', treating null as the empty string."""
    return F.md5(F.array_join(F.array(*parts), "|", null_replacement=""))
