"""Column expressions on whole texts: words, lines and ASCII case folding.

A word is a run of characters other than the space and the controls tab to
carriage return; only A-Z are folded to lower case.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS))


def words(text: Column) -> Column:
    """The words of a non-null text, in order; an empty array when it has none."""
    return bind(trimmed(text), lambda t: F.when(t == "", F.array().cast("array<string>"))
                .otherwise(F.split(t, BLANK_RUN, -1)))


def word_count(text: Column) -> Column:
    return F.size(words(F.coalesce(text, F.lit("")))).cast("long")


def lines(text: Column) -> Column:
    """The pieces of a non-null text between line feeds; an empty text is one empty line."""
    return F.split(text, "\n", -1)


def ascii_lower(text: Column) -> Column:
    """A-Z to a-z; all other letters stay. Texts of ASCII alone take the faster built-in."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))
