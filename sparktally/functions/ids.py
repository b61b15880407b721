"""Parsing of decimal ids and numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"
# A decimal number as written in the vector files: optional sign, digits with
# an optional fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_id(token: Column) -> Column:
    """Decimal digits (leading zeros allowed) as bigint; NULL if not an id or too big."""
    return F.when(token.rlike(DIGITS), token.try_cast("bigint"))


def is_id(token: Column) -> Column:
    return F.coalesce(parse_id(token).isNotNull(), F.lit(False))


def parse_number(token: Column) -> Column:
    """A decimal number as double, NULL when the text is not a plain number."""
    return F.when(token.rlike(DECIMAL_NUMBER), token.try_cast("double"))


def all_ids(tokens: Column) -> Column:
    """True when every element of an array of tokens is a valid id."""
    return F.forall(tokens, lambda t: is_id(t))
