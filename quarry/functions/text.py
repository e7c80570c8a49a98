"""Text-cleaning column expressions (JVM regular expressions, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the screening normaliser turns into spaces: ASCII punctuation except the
# backtick, plus every digit (the class runs from '+' to '=', which spans 0-9).
SCREEN_SYMBOLS = r"""[~!@#$%^&*()_+,\-./0-9:;<=>?{}|\[\]\\"']"""
# Emoticon block U+1F600 to U+1F64F, also replaced by a space.
EMOTICONS = r"[\x{1F600}-\x{1F64F}]"
# The whitespace characters that collapse to one space: space, tab, LF, CR, FF, VT.
ASCII_WHITESPACE = r"[ \t\n\r\f\x0B]"
NOT_ASCII_WHITESPACE = r"[^ \t\n\r\f\x0B]"


def joined_text(title: Column | str, body: Column | str) -> Column:
    """Title and body joined by one space, a null part read as empty."""
    return F.concat(F.coalesce(F.col(title) if isinstance(title, str) else title, F.lit("")),
                    F.lit(" "),
                    F.coalesce(F.col(body) if isinstance(body, str) else body, F.lit("")))


def screening_normalize(text: Column) -> Column:
    """Symbols, digits and emoticons become spaces; pad with one space each side;
    collapse whitespace runs to one space. Case and non-ASCII letters are kept."""
    x = F.regexp_replace(text, SCREEN_SYMBOLS, " ")
    x = F.regexp_replace(x, EMOTICONS, " ")
    x = F.concat(F.lit(" "), x, F.lit(" "))
    return F.regexp_replace(x, ASCII_WHITESPACE + "+", " ")


def strip_padding(text: Column) -> Column:
    """Remove the single padding space at each end left by :func:`screening_normalize`."""
    return F.regexp_replace(text, r"^ | $", "")


def scrub_for_training(text: Column) -> Column:
    """Lower-cased training text without tabs, line breaks, URLs and mailbox names,
    restricted to printable ASCII. The mail domain after '@' stays."""
    x = F.regexp_replace(text, r"[\t\n\r]", "")
    x = F.lower(x)
    x = F.regexp_replace(x, r"https?://" + NOT_ASCII_WHITESPACE + "*", "")
    x = F.regexp_replace(x, NOT_ASCII_WHITESPACE + "*@", "")
    return F.regexp_replace(x, r"[^\x20-\x7E]", "")


def word_count(text: Column) -> Column:
    """Number of space-separated words of a single-spaced, trimmed string."""
    return F.when(F.length(text) == 0, F.lit(0)).otherwise(F.size(F.split(text, " ")))


def name_title(name: Column) -> Column:
    """The title between the first comma and the following full stop, trimmed
    ('Braund, Mr. Owen' -> 'Mr'); null when the name has no such part."""
    t = F.trim(F.regexp_extract(name, r"^[^,]*,\s*([^.]*)\.", 1))
    return F.when(F.length(t) > 0, t)


def cabin_letter(cabin: Column) -> Column:
    """First letter of the cabin, or 'X' when the cabin is missing or empty."""
    c = F.trim(cabin)
    return F.when(c.isNull() | (F.length(c) == 0), F.lit("X")).otherwise(F.substring(c, 1, 1))


def ticket_prefix(ticket: Column) -> Column:
    """The ticket's leading text without dots and slashes ('STON/O2. 3101282' ->
    'STONO2', 'LINE' -> 'LINE'), or 'X' when the ticket is all digits or missing."""
    t = F.trim(ticket)
    parts = F.split(t, " ")
    head = F.translate(F.element_at(parts, 1), "./", "")
    return F.when(t.isNull() | t.rlike("^[0-9]*$"), F.lit("X")).otherwise(head)
