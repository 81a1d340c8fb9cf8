"""Text predicates and normalization. "Space" always means U+0020: a tab or line break counts as content."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rlike,
    trim,
    when,
)


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces. Never null."""
    return isnull(text) | (trim(text) == "")


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def fold_spacing(text: Column | str) -> Column:
    """Apply :func:`normalize_text` and collapse consecutive spaces into one."""
    return regexp_replace(normalize_text(text), " {2,}", " ")


def dialled_number(text: Column | str) -> Column:
    """Extract the ASCII digits of a phone number; null if there are none or it is an all-zero placeholder."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(rlike(text, lit("[1-9]")), digits)


def url_host(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the next slash; empty if the URL has no ``://``."""
    return regexp_extract(url, "://([^/]*)", 1)
