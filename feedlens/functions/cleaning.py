"""The tweet cleaner, one Column function per step.

The steps run in a fixed order and each one works on the result of the one
before, because a deletion can create a new match for a later pattern: the
text is lower-cased and loses its line feeds, then retweet markers, mentions,
hashtags and web addresses are deleted, the rest is split at non-word
characters, tokens that are not pure ASCII letters are dropped and stop words
are removed. Java regular expressions (which Spark uses) treat \\w, \\W and \\s
as ASCII classes, so 'café' becomes 'caf'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.text import col_of, split_keep_leading

# Retweet marker: 'rt' and the white space after it, anywhere (also inside words).
RETWEET = r"rt\s+"
# Word-safe retweet marker: only where no word character precedes 'rt'.
RETWEET_WORD_SAFE = r"(?<![A-Za-z0-9_])rt\s+"
# Mentions and hashtags: first with the white space before them, then bare.
MENTION_PATTERNS = (r"\s+@\w+", r"@\w+")
HASHTAG_PATTERNS = (r"\s+#\w+", r"#\w+")
# Web addresses, with and without the colon after the scheme; 'htt', 'http' and
# 'https' all count as schemes. The second pattern only fires when the first
# pass has spliced a new address together.
URL_PATTERNS = (
    r"htt(ps?)?://[\w/%.-]+",
    r"htt(ps?)?://[\w/%.-]+\s+",
    r"htt(ps?)?//[\w/%.-]+\s+",
    r"htt(ps?)?//[\w/%.-]+",
)
NON_WORD = r"\W+"
ALPHA_TOKEN = r"^[A-Za-z]+$"


def delete_all(text: Column, patterns: Sequence[str]) -> Column:
    for p in patterns:
        text = F.regexp_replace(text, p, "")
    return text


def normalize(text: Column | str, word_safe: bool = False) -> Column:
    """Lower-case by Unicode rules and delete line feeds (word-safe: turn them into spaces)."""
    return F.regexp_replace(F.lower(col_of(text)), "\n", " " if word_safe else "")


def strip_retweets(text: Column | str, word_safe: bool = False) -> Column:
    return F.regexp_replace(col_of(text), RETWEET_WORD_SAFE if word_safe else RETWEET, "")


def strip_mentions(text: Column | str) -> Column:
    return delete_all(col_of(text), MENTION_PATTERNS)


def strip_hashtags(text: Column | str) -> Column:
    return delete_all(col_of(text), HASHTAG_PATTERNS)


def strip_urls(text: Column | str) -> Column:
    return delete_all(col_of(text), URL_PATTERNS)


def split_nonword(text: Column | str) -> Column:
    """Pieces between runs of non-word characters, as Java's split gives them.

    A leading separator leaves a leading empty piece, trailing empty pieces are
    dropped and the empty text gives [''].
    """
    t = col_of(text)
    return split_keep_leading(t, F.regexp_replace(t, NON_WORD + "\\z", ""), NON_WORD)


def alpha_tokens(tokens: Column | str) -> Column:
    """Keep tokens made only of ASCII letters; 'gr8', 'snake_case' and '' go."""
    return F.filter(col_of(tokens), lambda t: t.rlike(ALPHA_TOKEN))


def remove_words(tokens: Column | str, words: Sequence[str]) -> Column:
    """Drop tokens equal to one of ``words`` (exact match), keeping order and repeats."""
    words = sorted(set(words))
    if not words:
        return col_of(tokens)
    return F.filter(col_of(tokens), lambda t: ~t.isin(words))


def cleaned_text(text: Column | str, word_safe: bool = False) -> Column:
    """The text after every deletion pass, before it is split into tokens."""
    t = normalize(text, word_safe)
    t = strip_retweets(t, word_safe)
    t = strip_mentions(t)
    t = strip_hashtags(t)
    return strip_urls(t)


def clean_tokens(text: Column | str, stop_words: Sequence[str], word_safe: bool = False) -> Column:
    """The whole cleaner: letter-only, stop-word-free tokens in order, with repeats."""
    return remove_words(alpha_tokens(split_nonword(cleaned_text(text, word_safe))), stop_words)


def join_tokens(tokens: Column | str, sep: str = "") -> Column:
    """Joined cleaned text; the default separator is none, fusing the tokens."""
    return F.array_join(col_of(tokens), sep)

