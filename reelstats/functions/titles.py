"""Catalogue titles are typed by hand as ``Name (YYYY)``.

The year is read from a final parenthesised four-digit group, so titles that
break the form keep their text and get a null year instead of being cut at a
fixed position. ``\\z`` is the true end of the text (Java's ``$`` would also
accept a position before a final line break).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A final "(dddd)" with optional white space around it.
_YEAR_SUFFIX = r"\s*\([0-9]{4}\)\s*\z"
_YEAR_GROUP = r"\(([0-9]{4})\)\s*\z"
# The strict form: text ending in anything but a space, then exactly one
# space, "(dddd)" and nothing after.
_WELL_FORMED = r"(?s)\A.*[^ ] \([0-9]{4}\)\z"


def release_year(raw_title: Column) -> Column:
    """Year string of a title, leading zeros kept; null without a final (dddd)."""
    return F.nullif(F.regexp_extract(raw_title, _YEAR_GROUP, 1), F.lit(""))


def bare_title(raw_title: Column) -> Column:
    """The title without its final year group and the white space around it."""
    return F.regexp_replace(raw_title, _YEAR_SUFFIX, "")


def is_well_formed_title(raw_title: Column) -> Column:
    """True when the title ends in exactly one space and '(dddd)' after some
    other text (so two spaces before the year, which a fixed-position cut
    would leave on the title, break the form)."""
    return raw_title.rlike(_WELL_FORMED)


def first_character(title: Column) -> Column:
    """First Unicode code point; null for an empty or null title."""
    return F.when(F.length(title) > 0, F.substring(title, 1, 1))
