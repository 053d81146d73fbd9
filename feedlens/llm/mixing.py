"""Mixing sources to target weights.

Each source gets a budget of words. Whole epochs of a source come first; what
is left of its budget is drawn by weighted sampling without replacement
(Efraimidis-Spirakis): every document draws an exponential key divided by its
quality weight, and documents are taken in key order until their sizes add up
to the rest. Draws depend on the document and the seed only, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.quality import RULES, text_measures
from feedlens.plans.workspace import write_table

ROWS_PER_BAND = 20_000


def sampling_weight() -> Column:
    """From 4, for a text within the strictest cutoff of every quality rule, down to 1, for one beyond the laxest of any.

    Reads the columns of ``quality.text_measures``.
    """
    exceeded = (sum((F.expr(score) > cut).cast("int") for cut in cuts) / len(cuts) for score, cuts in RULES.values())
    return 4 - 3 * F.greatest(*exceeded)


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """Budget of each source in ``sizes`` (``source``, ``source_size``), one row per source.

    Sources sorted by code point, null last, take ``weights`` in turn and divide
    ``share`` times the total among them. No source gets more than
    ``most_epochs`` times its size; the excess goes to the others by weight. That
    amounts to one common budget per unit of weight, found by capping sources in
    the order in which they fill up.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most_epochs)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("unit", left / open_weight)
    level = F.min(F.when(F.col("unit") * F.col("weight") <= F.col("cap"), F.struct(
        (F.col("cap") / F.col("weight")).alias("full"), "unit"))).over(everything)["unit"]
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    return rows.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def mix_sources(docs: DataFrame, path: str, carry: list[str] | None = None, share: float = 1.5,
                weights: tuple[int, ...] = (5, 2, 1), most_epochs: int = 2, seed: int = 11) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns the columns in ``carry`` (all by default) as the struct ``doc``,
    size (words of the text), source_size, target (of the source) and copies
    (0 to ``most_epochs``). A source's taken words miss its target by at most
    half the size of the one document at the edge. The measured table goes to
    ``path``.

    Documents without a source form a source of their own. A null or empty text
    has size 0. Rows that repeat a document whole share its draw and are taken
    alike. Sources without words have target 0 and are left out.
    """
    carried = F.struct(*(docs[c] for c in carry or docs.columns)).alias("doc")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    measured = docs.select(carried, "source", draw.alias("draw"), text_measures(F.coalesce("text", F.lit(""))).alias("m"))
    stored = write_table(measured.select("doc", "source", "draw", "m.w.*", "m.l.*", "m.n_symbols").select(
        "doc", "source", F.col("n_words").alias("size"), (-F.log("draw") / sampling_weight()).alias("key")), f"{path}/measured")
    # Keys are cut into bands, so that running sums are needed in one band of each source only.
    bands = max(1, -(-stored.count() // ROWS_PER_BAND))
    stored = stored.withColumn("band", F.floor((1 - F.exp(-F.col("key"))) * bands))

    per_band = stored.groupBy("source", "band").agg(F.sum("size").alias("size"))
    sizes = per_band.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, share, weights, most_epochs)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = write_table(targets.withColumn("epochs", epochs).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")), f"{path}/targets")
    budget = targets.select(F.col("source").alias("of"), "rest").where(F.col("rest") > 0)

    through = Window.partitionBy("source").orderBy("band")
    edge = (per_band.withColumn("sum", F.sum("size").over(through))
            .join(budget, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("sum") - F.col("size") <= F.col("rest")) & (F.col("sum") > F.col("rest")))
            .select("of", F.col("band").alias("edge_band"), (F.col("rest") - F.col("sum") + F.col("size")).alias("room")))
    in_band = stored.select("source", "size", "key", "band").join(
        edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("band") == F.col("edge_band")))
    by_key = Window.partitionBy("of").orderBy("key")
    last = (in_band.withColumn("sum", F.sum("size").over(by_key))
            .groupBy("of", "edge_band")
            .agg(F.max(F.when(F.col("sum") - F.col("size") / 2 <= F.col("room"), F.col("key"))).alias("edge_key")))

    # One row per source, written so that Spark knows its size: small ones are broadcast, and a large
    # source's documents are not brought into one task.
    plan = write_table(targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
                       .select(F.col("source").alias("of"), "source_size", "target", "epochs", "edge_band", "edge_key"),
                       f"{path}/plan")
    drawn = (F.col("band") < F.col("edge_band")) | ((F.col("band") == F.col("edge_band")) & (F.col("key") <= F.col("edge_key")))
    return (stored.join(plan, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("doc", "size", "source_size", "target",
                    (F.col("epochs") + F.coalesce(drawn, F.lit(False)).cast("int")).cast("int").alias("copies")))
