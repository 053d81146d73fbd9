"""Word search over the stored feed.

A search word matches a space-separated token when the token's lower-case
form contains the lower-cased word as a literal substring; a token counts once
however often the word occurs in it. Counting happens inside each row (an
array filter over the row's tokens), so the only data that crosses the
network is one partial sum per partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.envelope import MESSAGE, POST, author
from feedlens.functions.text import check_search_word, decode_utf8, space_tokens, word_occurrences
from feedlens.functions.timecols import utc_date

FEED_TOPICS = (POST, MESSAGE)
ALL = "all"

# Looking for so many words in a text takes less time than cutting it into groups of characters.
FEW_WORDS = 1_000


def feed_rows(bus: DataFrame, topics: Sequence[str] = FEED_TOPICS) -> DataFrame:
    """Bus rows whose topic is exactly one of ``topics``; the payload decoded to ``text``."""
    return bus.where(F.col("topic").isin(list(topics))).withColumn("text", decode_utf8("data"))


def count_occurrences(bus: DataFrame, word: str, topics: Sequence[str] = FEED_TOPICS) -> DataFrame:
    """Occurrences of ``word`` per topic and in total: one row per topic plus 'all'.

    A topic without rows reports 0. The per-topic sums come from a single
    global aggregate (one partial row per partition), then are unpivoted.
    """
    topics = list(dict.fromkeys(topics))
    occ = word_occurrences("text", word)
    sums = feed_rows(bus, topics).agg(
        *[F.coalesce(F.sum(F.when(F.col("topic") == t, occ)), F.lit(0)).alias(f"t{i}") for i, t in enumerate(topics)]
    )
    total = sum((F.col(f"t{i}") for i in range(len(topics))), F.lit(0))
    entries = [F.struct(F.lit(t).alias("topic"), F.col(f"t{i}").alias("occurrences")) for i, t in enumerate(topics)]
    entries.append(F.struct(F.lit(ALL).alias("topic"), total.alias("occurrences")))
    return sums.select(F.inline(F.array(*entries))).select(
        "topic", F.col("occurrences").cast("long").alias("occurrences"))


def explode_words(bus: DataFrame, topics: Sequence[str] = FEED_TOPICS) -> DataFrame:
    """One row per space-separated token of each stored post and message, with its 0-based position."""
    return feed_rows(bus, topics).select(
        "message_id", "topic", F.posexplode(space_tokens("text")).alias("pos", "token")
    ).select("message_id", "topic", F.col("pos").cast("int").alias("pos"), "token")


def matching_tokens(bus: DataFrame, word: str, topics: Sequence[str] = FEED_TOPICS) -> DataFrame:
    """Every token containing the search word, in its original case, with its position."""
    needle = check_search_word(word)
    return explode_words(bus, topics).where(F.lower("token").contains(F.lit(needle)))


def search_by_author(bus: DataFrame, word: str) -> DataFrame:
    """Per topic and author: rows and the word's occurrences (null author is its own group)."""
    occ = word_occurrences("text", word)
    return (
        feed_rows(bus)
        .select("topic", author("topic", "attributes").alias("author"), occ.alias("occ"))
        .groupBy("topic", "author")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("occ").cast("long").alias("occurrences"))
    )


def calendar(spark, topics: Sequence[str], first_day, last_day) -> DataFrame:
    """Every (topic, day) from ``first_day`` to ``last_day``, generated in parallel."""
    n_days = (last_day - first_day).days + 1
    topic_array = F.array(*[F.lit(t) for t in topics])
    k = len(topics)
    return spark.range(0, n_days * k).select(
        F.element_at(topic_array, (F.col("id") % k + 1).cast("int")).alias("topic"),
        F.date_add(F.lit(first_day), (F.col("id") / k).cast("int")).alias("day"),
    )


def search_daily_trend(bus: DataFrame, word: str, topics: Sequence[str] = FEED_TOPICS) -> DataFrame:
    """The word's occurrences per topic and UTC publish day, every day in the span present (0 when idle)."""
    occ = word_occurrences("text", word)
    rows = feed_rows(bus, topics).select("topic", utc_date("publish_time").alias("day"), occ.alias("occ"))
    counts = rows.groupBy("topic", "day").agg(F.sum("occ").alias("occurrences"))
    # The span needs only publish times, so this pass never reads the payloads.
    bounds = (
        bus.where(F.col("topic").isin(list(topics)))
        .agg(F.min(utc_date("publish_time")), F.max(utc_date("publish_time")))
        .first()
    )
    if bounds[0] is None:
        return counts.select("topic", "day", F.col("occurrences").cast("long"))
    zeros = calendar(bus.sparkSession, topics, bounds[0], bounds[1]).withColumn("occurrences", F.lit(0).cast("long"))
    return (
        counts.unionByName(zeros)
        .groupBy("topic", "day")
        .agg(F.sum("occurrences").cast("long").alias("occurrences"))
    )


def valid_terms(terms: DataFrame) -> DataFrame:
    """Terms with a non-empty word, and the distinct topics each one lists."""
    topics = F.filter(F.array_distinct(F.coalesce("topics", F.array())), lambda t: t.isNotNull())
    return terms.where(F.col("word").isNotNull() & (F.col("word") != "")).select("term_id", "word", topics.alias("topics"))


def character_groups(text: Column) -> Column:
    """The distinct pieces of one to three characters in ``text``."""
    # Each match takes one character and captures the piece that starts there.
    return F.concat(*(F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), F.lit(1))) for n in (1, 2, 3)))


def listed_words(search_terms: DataFrame) -> DataFrame:
    """The lower-case ``needle`` of each valid term, once for every topic it lists."""
    return valid_terms(search_terms).select("term_id", F.lower("word").alias("needle"), F.explode("topics").alias("topic"))


def match_words(texts: DataFrame, column: str, search_terms: DataFrame) -> DataFrame:
    """``texts`` (``topic``, lower-case ``column``, ...) joined to every word saved for the topic that one of its tokens contains.

    ``column`` may hold whole texts or single tokens: a word without a space lies
    in a text if and only if it lies in one of its tokens, and no token contains
    a space. Up to ``FEW_WORDS`` words are each looked for in every text. Of more
    words, texts meet those whose first three characters (all of a shorter word)
    they hold, so the work per text does not grow with the number of terms. Each
    text and word pair comes once, however many terms save the word. Adds ``needle``.
    """
    words = listed_words(search_terms).select("topic", "needle").where(~F.contains("needle", F.lit(" "))).distinct()
    if words.limit(FEW_WORDS + 1).count() <= FEW_WORDS:
        return texts.join(F.broadcast(words), "topic").where(F.contains(column, "needle"))
    words = words.withColumn("gram", F.substring("needle", 1, 3))
    pieces = texts.withColumn("gram", F.explode(character_groups(F.col(column))))
    return pieces.join(words, ["topic", "gram"]).where(F.contains(column, "needle")).drop("gram")


def match_terms(texts: DataFrame, column: str, search_terms: DataFrame) -> DataFrame:
    """``texts`` joined to every term listing the topic whose word it contains, as in ``match_words``. Adds ``term_id``."""
    return match_words(texts, column, search_terms).join(listed_words(search_terms), ["topic", "needle"]).drop("needle")


def matching_rows(bus: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Each bus row once for every saved term that lists its topic and matches its text; equal rows count once.

    Returns term_id, topic, message_id, from_user, text and publish_time, and
    ``content``, which is equal for rows that agree in all of these but the term.
    """
    rows = bus.select("topic", "message_id", author("topic", "attributes").alias("from_user"),
                      decode_utf8("data").alias("text"), "publish_time").where("text IS NOT NULL").distinct()
    whole = F.to_json(F.struct("topic", "message_id", "from_user", "text", F.unix_micros("publish_time").alias("time")))
    rows = rows.withColumn("content", F.sha2(whole, 256)).withColumn("lowered", F.lower("text"))
    return match_terms(rows, "lowered", search_terms.distinct()).select(
        "term_id", "content", "topic", "message_id", "from_user", "text", "publish_time")


def _lower_tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), " ", -1), lambda t: t != "")


def token_counts(bus: DataFrame, *keys: Column) -> DataFrame:
    """How often each lower-case token occurs per topic and ``keys``, over all topics."""
    tokens = bus.select("topic", *keys, F.explode(_lower_tokens(decode_utf8("data"))).alias("token"))
    return tokens.groupBy(*tokens.columns).agg(F.count(F.lit(1)).alias("n"))


def search_all_terms(bus: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Word counts for every saved term over the topics it lists, plus its 'all' total.

    Terms with a null or empty word are skipped; a term with no topics reports
    only 'all' with 0. Repeated words count separately under their own term ids.
    """
    counts = match_terms(token_counts(bus), "token", search_terms).select("term_id", "topic", F.col("n").alias("occurrences"))
    labels = F.explode(F.concat("topics", F.array(F.lit(ALL)))).alias("topic")
    zeros = valid_terms(search_terms).select("term_id", labels, F.lit(0).cast("long").alias("occurrences"))
    return (
        counts.unionByName(counts.withColumn("topic", F.lit(ALL))).unionByName(zeros)
        .groupBy("term_id", "topic").agg(F.sum("occurrences").cast("long").alias("occurrences"))
    )


def search_term_trend(bus: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Occurrences of every saved term per listed topic and UTC publish day, 0 on days without any.

    All terms share the days from the first to the last one on the bus.
    """
    day = utc_date("publish_time")
    counts = match_terms(token_counts(bus, day.alias("day")), "token", search_terms).select(
        "term_id", "topic", "day", F.col("n").alias("occurrences"))
    span = bus.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first IS NOT NULL")  # one row
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    lines = valid_terms(search_terms).select("term_id", "word", F.explode("topics").alias("topic"))
    grid = lines.join(F.broadcast(days))
    sums = counts.groupBy("term_id", "topic", "day").agg(F.sum("occurrences").cast("long").alias("occurrences"))
    return grid.join(sums, ["term_id", "topic", "day"], "left").select(
        "term_id", "word", "topic", "day", F.coalesce("occurrences", F.lit(0).cast("long")).alias("occurrences"))


def word_index(bus: DataFrame) -> DataFrame:
    """Per topic, UTC publish day and lower-case token of posts and messages: occurrences and distinct messages.

    Tokens are counted per message first, which spreads a very common one over many tasks.
    """
    tokens = feed_rows(bus).select("topic", utc_date("publish_time").alias("day"), "message_id",
                                   F.explode(_lower_tokens(F.col("text"))).alias("token"))
    per_message = tokens.groupBy("topic", "day", "token", "message_id").agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("topic", "day", "token").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("messages"))
