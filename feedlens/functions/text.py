"""Column expressions for payload decoding, tokenising and word matching.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation (array lambdas are evaluated by the
JVM as well) and serves batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: the six ASCII white-space characters the classifier tokenizer splits on.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def empty_strings() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(data: Column | str) -> Column:
    """Text of a binary payload read as UTF-8.

    Each invalid byte sequence becomes U+FFFD, so a corrupt payload never stops
    a job; null stays null and empty bytes give the empty string.
    """
    return F.make_valid_utf8(col_of(data).cast("string"))


def split_keep_leading(text: Column, trimmed: Column, separator: str) -> Column:
    """Split like Java's ``String.split``: trailing empty pieces are dropped.

    ``trimmed`` is ``text`` with its trailing separators removed. The empty
    text gives one empty piece, a text of separators only gives none.
    """
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", empty_strings())
        .otherwise(F.split(trimmed, separator, -1))
    )


def space_tokens(text: Column | str) -> Column:
    """Tokens split on the space character U+0020 only.

    'a  b' gives [a, '', b], ' a' gives ['', a], 'a  ' gives [a]; tabs and
    line feeds stay inside tokens. Null text gives null.
    """
    t = col_of(text)
    # rtrim without a trim string removes U+0020 only.
    return split_keep_leading(t, F.rtrim(t), " ")


def whitespace_tokens(text: Column | str) -> Column:
    """The classifier tokenizer: lower-case, then split on single white-space characters.

    Runs of white space leave empty tokens between them, trailing white space
    is dropped, punctuation stays: 'Good DAY!' gives [good, day!]. The empty
    text gives [''], white space only gives []. Null text gives null.
    """
    t = F.lower(col_of(text))
    return split_keep_leading(t, F.regexp_replace(t, WHITESPACE + "+\\z", ""), WHITESPACE)


def check_search_word(word: str | None) -> str:
    """Validate a search word and return it lower-cased, never trimmed."""
    if word is None or word == "":
        raise ValueError("the search word must be a non-empty string")
    return word.lower()


def count_containing(tokens: Column, needle: str) -> Column:
    """Number of tokens containing ``needle``; tokens and needle must already be lower-case.

    A token counts once however often the word occurs in it; null gives 0.
    """
    hits = F.size(F.filter(tokens, lambda t: t.contains(F.lit(needle))))
    return F.when(tokens.isNull(), F.lit(0)).otherwise(hits).cast("long")


def word_occurrences(text: Column | str, word: str) -> Column:
    """Occurrences of a search word in a text: space tokens containing it, ignoring case."""
    needle = check_search_word(word)
    t = col_of(text)
    # Lower-casing never creates or removes a space, so lower-case the text once.
    return count_containing(F.split(F.lower(t), " ", -1), needle)

