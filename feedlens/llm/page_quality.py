"""Which web pages read like documents that people called poor.

Pages carry no labels of their own, but documents do. Labelled documents teach
how often poor and good texts show each level of symbols, repetition and word
length (naive Bayes over fixed bins), and each page's visible text is judged by
that. A page's number plays no part.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.quality import RULES, text_measures

ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def visible_text(html: Column) -> Column:
    """What a reader sees of a page's text, without title, menus, scripts and tags; each tag ends a line."""
    text = F.regexp_replace(html, r"(?is)<(script|style|nav|title)\b.*?</\1\s*>|<!--.*?-->|<[^>]*+>", "\n")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _with_bins(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` with one column per quality measure: how many of its cutoffs the text exceeds."""
    measured = rows.withColumn("m", text_measures(F.coalesce(text, F.lit("")))).select(*rows.columns, "m.w.*", "m.l.*", "m.n_symbols")
    return measured.select(*rows.columns, *(
        sum(((F.expr(score) > cut).cast("int") for cut in cuts), F.lit(0)).alias(rule) for rule, (score, cuts) in RULES.items()))


def poor_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """``page_id`` and ``poor`` (1 or 0) of every row of ``pages`` (``page_id``, ``html``).

    ``labels`` (``doc_id``, ``quality``, 1 for good) covers some of ``docs``
    (``doc_id``, ``text``). At most ``most_labels`` documents are learned from,
    chosen by a hash of their ids. A document labelled more than once is good
    only if all its labels say so. Pages with null html have a null outcome;
    without labels, no page is poor.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    learned = _with_bins(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("quality", "text"), F.col("text"))
    good = F.col("quality") == 1
    sizes = {rule: len(cuts) + 1 for rule, (_, cuts) in RULES.items()}
    counts = learned.agg(F.count_if(~good).alias("poor"), F.count_if(good).alias("good"), *(
        F.array(*(F.count_if(is_one & (F.col(rule) == level)) for level in range(size))).alias(f"{kind}_{rule}")
        for rule, size in sizes.items() for kind, is_one in (("poor", ~good), ("good", good)))).first()
    score = F.lit(log((counts["poor"] + 1) / (counts["good"] + 1)))
    for rule, size in sizes.items():
        weights = [log((p + 1) / (counts["poor"] + size)) - log((g + 1) / (counts["good"] + size))
                   for p, g in zip(counts[f"poor_{rule}"], counts[f"good_{rule}"], strict=True)]
        score = score + F.get(F.array(*map(F.lit, weights)), F.col(rule))
    judged = _with_bins(pages.select("page_id", visible_text(F.col("html")).alias("text")), F.col("text"))
    return judged.select("page_id", F.when(F.col("text").isNotNull(), (score > 0).cast("int")).alias("poor"))
