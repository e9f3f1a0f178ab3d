"""Text expressions: URL hosts, labels and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host of a URL: after optional leading white space, an optional scheme (a letter, then
# letters, digits, '+', '.', '-', then '://'), optional user info up to '@', then the host up
# to the first '/', '?', '#' or ':'. Case-insensitive, so only the host is lower-cased
# afterwards, never the whole (possibly very long) URL. Works for URLs without a scheme.
URL_HOST_PATTERN = r"(?i)^\s*+(?:[a-z][a-z0-9+.\-]*+://)?+(?:[^/?#@]*+@)?+([^/?#:]*+)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters treated as white space around values: blank, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space (any of WHITE_SPACE, not only blanks)."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def url_host(url: Column | str) -> Column:
    """The lower-cased host of a URL, NULL for a NULL or empty URL or an empty host.

    White space around the URL is dropped; inside it, also before the first '/', it stays.
    """
    host = F.lower(F.regexp_extract(trim_space(url), URL_HOST_PATTERN, 1))
    return F.when(host != "", host)


def na_text(c: Column | str) -> Column:
    """Text of a value with a missing value written as 'NA'."""
    return F.coalesce(col_of(c).cast("string"), F.lit("NA"))


def title_key(c: Column | str) -> Column:
    """A title reduced for matching: lower case, every run of characters other than
    letters and digits made one space, ends trimmed; NULL when nothing is left."""
    reduced = F.trim(F.regexp_replace(F.lower(col_of(c)), r"[^\p{L}\p{N}]+", " "))
    return F.when(reduced != "", reduced)


def strip_suffix(c: Column | str, suffix: str) -> Column:
    """Remove one trailing occurrence of a literal suffix."""
    return F.regexp_replace(col_of(c), _regex_literal(suffix) + "$", "")


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)


def percent_label(ratio: Column | str) -> Column:
    """A ratio as a percentage with one decimal, rounded half to even, at least 5 wide.

    0.0625 gives ' 6.2%', 1.0 gives '100.0%'. NULL stays NULL.
    """
    r = col_of(ratio)
    pct = F.bround(r * F.lit(100.0), 1)
    text = F.concat(F.format_string("%.1f", pct), F.lit("%"))
    padded = F.when(F.length(text) < 5, F.lpad(text, 5, " ")).otherwise(text)
    return F.when(r.isNotNull(), padded)


def thousands_label(count: Column | str) -> Column:
    """A whole number with comma thousands separators: 1234567 gives '1,234,567'."""
    return F.format_number(col_of(count).cast("long"), 0)
