"""Validation of delivered ``::`` text lines.

Each feed has one rule. A line is prepared by dropping one leading byte-order
mark and then spaces, tabs and carriage returns at both ends; it is then split
on every '::'. Validity is a plain Boolean column, so valid and invalid lines
are one filter apart and never overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]{1,18}\z"


def prepared_line(line: Column) -> Column:
    no_bom = F.regexp_replace(line, "\\A\ufeff", "")
    return F.regexp_replace(no_bom, r"\A[ \t\r]+|[ \t\r]+\z", "")


def split_fields(line: Column) -> Column:
    return F.split(prepared_line(line), "::", -1)


def _digits(fields: Column, i: int) -> Column:
    return F.get(fields, i).rlike(_DIGITS)


def _number(fields: Column, i: int, type_: str = "bigint") -> Column:
    return F.get(fields, i).try_cast(type_)


def rating_line_valid(fields: Column) -> Column:
    """Four fields of 1-18 ASCII digits, the third (the score) in 1..5."""
    return ((F.size(fields) == 4)
            & F.forall(fields, lambda x: x.rlike(_DIGITS))
            & _number(fields, 2).between(1, 5))


def movie_line_valid(fields: Column) -> Column:
    """Three fields: a 1-18 digit id, a non-empty title, any genre text."""
    return (F.size(fields) == 3) & _digits(fields, 0) & (F.length(F.get(fields, 1)) > 0)


def user_line_valid(fields: Column) -> Column:
    """Five fields; the id, age and occupation are 1-18 ASCII digits."""
    return (F.size(fields) == 5) & _digits(fields, 0) & _digits(fields, 2) & _digits(fields, 3)


def rating_columns(fields: Column) -> list[Column]:
    return [_number(fields, 0).alias("user_id"), _number(fields, 1).alias("movie_id"),
            _number(fields, 2, "int").alias("rating"), _number(fields, 3).alias("epoch_s")]


def movie_columns(fields: Column) -> list[Column]:
    return [_number(fields, 0).alias("movie_id"), F.get(fields, 1).alias("raw_title"),
            F.get(fields, 2).alias("raw_genres")]


def user_columns(fields: Column) -> list[Column]:
    return [_number(fields, 0).alias("user_id"), F.get(fields, 1).alias("gender"),
            _number(fields, 2, "int").alias("age"), _number(fields, 3, "int").alias("occupation"),
            F.get(fields, 4).alias("zipcode")]


@dataclass(frozen=True)
class FeedRule:
    feed: str
    is_valid: object
    columns: object


# The rule of each feed, by the file name the drop was delivered as.
FEED_RULES = {
    "ratings.dat": FeedRule("ratings.dat", rating_line_valid, rating_columns),
    "movies.dat": FeedRule("movies.dat", movie_line_valid, movie_columns),
    "users.dat": FeedRule("users.dat", user_line_valid, user_columns),
}


def line_valid(feed: Column, fields: Column) -> Column:
    """Validity of a line under the rule of its own feed; unknown feeds are invalid."""
    expr = None
    for name, rule in FEED_RULES.items():
        cond = feed == name
        expr = F.when(cond, rule.is_valid(fields)) if expr is None else expr.when(cond, rule.is_valid(fields))
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))
