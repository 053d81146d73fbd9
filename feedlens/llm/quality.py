"""Quality rules whose cutoffs provably spare good documents.

Each rule scores a document; scores above the rule's cutoff reject it. People
have labelled some documents, and the good ones among them show how often
cutoffs would reject wrongly. Per stratum (language), the cutoffs of all rules
are tightened together in a fixed order for as long as an exact binomial test
shows that the share of good documents they reject is below a limit. As the
first failure ends the tightening, only the strata count as several tests
(Bonferroni), and the guarantee holds for all of them at once. A stratum with
too few labels rejects nothing by these rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.textcols import bind, lines, trimmed, words
from feedlens.plans.workspace import write_table

# Score of a document, and the cutoffs tried for it, all fixed before any label is seen.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", [0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3]),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", [0.1, 0.2, 0.3, 0.4, 0.5, 0.7]),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", [0.1, 0.15, 0.2, 0.3, 0.4]),
    "word_length": ("word_chars / greatest(n_words, 1)", [8.0, 10.0, 12.0, 15.0, 20.0]),
}
# The order in which cutoffs are tightened: every rule's laxest first, then every rule's next.
STEPS = [(rule, cut) for _, rule, cut in sorted(
    ((i, rule, cut) for rule, (_, cuts) in RULES.items() for i, cut in enumerate(sorted(cuts, reverse=True))),
    key=lambda step: step[0])]


def repeated_words(tokens: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in ``tokens``.

    Each window's hash carries its position in the low bits, so one sort brings
    equal windows together without losing their places. Where hashes agree, the
    words themselves are compared.
    """
    def count(w: Column, low: Column) -> Column:
        def window(i: Column) -> Column:
            key = F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
            return key.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))

        def key(x: Column) -> Column:
            return x.bitwiseAND(F.bitwise_not(low))

        def same(x: Column, y: Column) -> Column:
            i, j = (mark.bitwiseAND(low).cast("int") for mark in (x, y))
            return (F.get(w, i) == F.get(w, j)) & (F.get(w, i + 1) == F.get(w, j + 1)) & (F.get(w, i + 2) == F.get(w, j + 2))

        def repeated(marked: Column, x: Column, i: Column) -> Column:
            beside = [F.get(marked, i + 1), F.get(marked, i - 1)]
            alike = [F.coalesce(key(x) == key(y), F.lit(False)) for y in beside]
            # Other windows with the same hash may lie between two equal ones; this is rare.
            apart = F.exists(marked, lambda y: (y != x) & (key(x) == key(y)) & same(x, y))
            return (alike[0] | alike[1]) & ((alike[0] & same(x, beside[0])) | (alike[1] & same(x, beside[1])) | apart)

        def repeats(marked: Column) -> Column:
            return F.filter(marked, lambda x, i: repeated(marked, x, i))

        def covered(at: Column) -> Column:
            reach = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
            return F.aggregate(reach, F.lit(0).cast("long"), lambda total, r: total + r)

        marked = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), window))
        places = bind(marked, lambda m: F.sort_array(F.transform(repeats(m), lambda x: x.bitwiseAND(low))))
        return bind(places, covered)

    low_bits = F.pow(F.lit(2.0), F.length(F.bin(F.size(tokens)))).cast("long") - 1
    return F.when(F.size(tokens) < 4, F.lit(0).cast("long")).otherwise(bind(low_bits, lambda low: count(tokens, low)))


def text_measures(text: Column) -> Column:
    """Struct of what the rules look at: words, their characters, symbols, repeated lines and words."""
    def measure(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"),
                        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        repeated_words(w).alias("n_repeat_words"))

    full = F.filter(lines(text), lambda line: trimmed(line) != "")
    of_lines = bind(full, lambda f: F.struct(F.size(f).cast("long").alias("n_lines"),
                                             (F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    return F.struct(bind(words(text), measure).alias("w"), of_lines.alias("l"), symbols.cast("long").alias("n_symbols"))


def log_binomial_tail(errors: Column, trials: Column, rate: float) -> Column:
    """Natural logarithm of the chance of at most ``errors`` in ``trials`` at this error ``rate``, exactly summed."""
    odds = F.log(F.lit(rate / (1 - rate)))
    none = trials * F.log(F.lit(1 - rate))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((trials - i + 1) / i) + odds
        top, rest = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(rest - top))).alias("total"))

    start = F.struct(none.alias("term"), none.alias("total"))
    steps = F.when(errors > 0, F.sequence(F.lit(1).cast("long"), errors)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda s: s["total"])


def safe_cutoffs(good: DataFrame, risk: float = 0.01, doubt: float = 0.05) -> DataFrame:
    """The strictest safe cutoffs per stratum, as one row (stratum, <rule>_cutoff ...) per stratum.

    ``good`` holds ``stratum`` and the rules' scores of labelled good documents.
    With confidence 1 - ``doubt``, the rules together reject at most ``risk`` of
    a stratum's good documents. A cutoff is null where none of its rule is safe;
    strata without any safe cutoff are left out.
    """
    rejected_at = F.least(*(F.when(F.col(rule) > cut, i) for i, (rule, cut) in enumerate(STEPS)))
    errors = F.array(*(F.count_if(F.col("rejected_at") <= i) for i in range(len(STEPS))))
    tried = good.select("stratum", rejected_at.alias("rejected_at")).groupBy("stratum").agg(
        F.count("*").alias("trials"), errors.alias("errors"))
    strata = tried.agg(F.count("*").alias("strata"))  # one row

    def unsafe(wrong: Column) -> Column:
        tail = log_binomial_tail(wrong, F.col("trials"), risk)
        return F.when(wrong >= F.col("trials") * risk, True).otherwise(tail > F.log(F.lit(doubt) / F.col("strata")))

    first_unsafe = F.array_position(F.transform("errors", unsafe), True)  # from 1; 0 if all are safe
    steps = F.when(first_unsafe == 0, len(STEPS)).otherwise(first_unsafe - 1)
    passed = tried.join(F.broadcast(strata)).select("stratum", steps.alias("steps")).where("steps > 0")
    return passed.select("stratum", *(
        F.least(*(F.when(F.col("steps") > i, cut) for i, (of, cut) in enumerate(STEPS) if of == rule)).alias(f"{rule}_cutoff")
        for rule in RULES))


def judge_quality(docs: DataFrame, labels: DataFrame, path: str, carry: list[str] | None = None,
                  risk: float = 0.01, doubt: float = 0.05) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Returns the columns in ``carry`` (all by default) as the struct ``doc``,
    n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines,
    n_repeat_words, base_failed and kept. ``labels`` holds ``doc_id`` and
    ``quality``, 1 for good. ``base_failed`` marks texts of fewer than 50 words
    or with more than half their words in repeated three-word windows. The
    measured table goes to ``path``.

    A null text has no words and fails. Documents without a language form a
    stratum of their own. A document labelled more than once counts as good only
    if all its labels say so, a text shared by several documents as one trial;
    repeated rows are judged alike. Without labels
    only the base rules reject.
    """
    carried = F.struct(*(docs[c] for c in carry or docs.columns)).alias("doc")
    measured = docs.select(carried, F.col("doc_id").alias("number"), F.col("lang").alias("stratum"),
                           F.xxhash64("text").alias("text_hash"), text_measures(F.coalesce("text", F.lit(""))).alias("m"))
    measured = measured.select("doc", "number", "stratum", "text_hash", "m.w.*", "m.l.*", "m.n_symbols")
    stored = write_table(measured, f"{path}/measured")
    stored = stored.select("*", *(F.expr(score).alias(rule) for rule, (score, _) in RULES.items()))
    stored = stored.withColumn("base_failed", (F.col("n_words") < 50)
                               | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    good = labels.groupBy(F.col("doc_id").alias("number")).agg(F.min("quality").alias("quality")).where("quality = 1")
    # Cutoffs judge only what the base rules pass, so only such documents are tested. Copies prove no more than one text.
    holdout = (stored.where(~F.col("base_failed")).select("number", "stratum", "text_hash", *RULES)
               .join(good, "number", "left_semi").dropDuplicates(["stratum", "text_hash"]))
    cutoffs = safe_cutoffs(holdout, risk, doubt).withColumnRenamed("stratum", "of")
    judged = stored.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(F.col(rule) > F.col(f"{rule}_cutoff"), F.lit(False))
    return judged.select("doc", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))
