"""Multinomial Naive Bayes sentiment model on hashed term counts.

Training is one distributed pass that counts, per class, the rows and the tokens
in each hash bucket. Everything else follows from these counts: the model, its
report, a model that has learned more tweets (counts added) and models that
have not seen a part of the corpus (counts left out). ``HashingTF`` and
``NaiveBayes`` of Spark ML do the scoring.
With ``N`` training rows, ``K`` classes, ``n_c`` rows and ``T_c`` tokens in
class ``c`` and ``t_cj`` of them in bucket ``j``::

    prior_c  = ln((n_c + 1) / (N + K))
    theta_cj = ln((t_cj + 1) / (T_c + 262144))
    raw_c    = prior_c + sum_j x_j * theta_cj      probability = softmax(raw)

Classes are the distinct labels in ascending order; ``prediction`` is the
0-based class index with the largest raw score (ties to the lower) and
``predicted_label`` the label itself. The model is saved with its labels and
its tokenizing options, so scoring (batch or streaming) tokenizes exactly as
training did. The model's size depends on the feature width and the number of
classes, never on the data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import cleaning
from feedlens.functions.hashing import NUM_FEATURES, hashing_tf, sparse_entries
from feedlens.functions.text import empty_strings, whitespace_tokens
from feedlens.operators.corpus import valid_training_rows
from feedlens.plans.workspace import run_dir, write_table

FORMAT_VERSION = 3
# Tokens of a class in a hash bucket; where the bucket is null, rows of the class.
COUNTS_SCHEMA = "label INT, bucket INT, n BIGINT"

_TOKENS, _FEATURES, _LABEL_INDEX, _WEIGHT = "nb_tokens", "nb_features", "nb_label_index", "nb_weight"
_RAW, _PROBABILITY, _PREDICTION = "nb_raw", "nb_probability", "nb_prediction"


def model_tokens(text: Column | str, clean: bool = False, stop_words: Sequence[str] = (),
                 word_safe: bool = False) -> Column:
    """The tokens a model sees: raw white-space tokens, or the cleaner's tokens."""
    if clean:
        return cleaning.clean_tokens(text, stop_words, word_safe)
    return whitespace_tokens(text)


def count_terms(corpus: DataFrame, *keys: str, clean: bool = False, stop_words: Sequence[str] = (),
                word_safe: bool = False) -> DataFrame:
    """Rows per label and tokens per label and hash bucket, for each value of ``keys``.

    Rows with null text or without a non-negative label are skipped. Counted in
    one pass and combined map-side.
    """
    tokens = valid_training_rows(corpus).select(
        *keys, "label", model_tokens("text", clean, stop_words, word_safe).alias(_TOKENS))
    one_row = F.array(F.struct(F.lit(None).cast("int").alias("bucket"), F.lit(1.0).alias("tf")))
    entries = hashing_tf(_TOKENS, _FEATURES).transform(tokens).select(
        *keys, "label", F.inline(F.concat(one_row, sparse_entries(_FEATURES))))
    return entries.groupBy(*keys, F.col("label").cast("int").alias("label"), "bucket").agg(F.sum("tf").cast("long").alias("n"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Counts of several corpora as those of all together."""
    return counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))


def fit_pipeline(counts: DataFrame) -> tuple[PipelineModel, list[int]]:
    """The scoring pipeline that follows from ``counts``, and its class labels.

    Naive Bayes needs only each class's totals, so it is trained on two rows per
    class: one that holds all tokens, and one without any for the remaining rows.
    """
    table = counts.select("label", "bucket", "n").toArrow()  # as large as the model, whatever the corpus
    label, n = table["label"].to_numpy(), table["n"].to_numpy()
    bucket = table["bucket"].fill_null(-1).to_numpy()
    labels = sorted(set(label.tolist()))
    if not labels:
        raise ValueError("no valid training rows")
    rows = []
    for index, of in enumerate(labels):
        mine = np.flatnonzero(label == of)
        mine = mine[np.argsort(bucket[mine])]
        docs, tokens = int(n[mine[0]]), mine[1:]
        rows.append((float(index), Vectors.sparse(NUM_FEATURES, bucket[tokens], n[tokens].astype(float)), 1.0))
        if docs > 1:
            rows.append((float(index), Vectors.sparse(NUM_FEATURES, [], []), docs - 1.0))
    train = counts.sparkSession.createDataFrame(rows, [_LABEL_INDEX, _FEATURES, _WEIGHT])
    bayes = NaiveBayes(featuresCol=_FEATURES, labelCol=_LABEL_INDEX, weightCol=_WEIGHT, smoothing=1.0, modelType="multinomial",
                       rawPredictionCol=_RAW, probabilityCol=_PROBABILITY, predictionCol=_PREDICTION)
    return PipelineModel([hashing_tf(_TOKENS, _FEATURES), bayes.fit(train)]), labels


class SentimentModel:
    """A scoring pipeline with the counts, class labels and tokenizing options it came from.

    ``deliveries`` names the later corpora it has learned.
    """

    def __init__(self, pipeline: PipelineModel, labels: Sequence[int], counts: DataFrame, clean: bool = False,
                 stop_words: Sequence[str] = (), word_safe: bool = False, deliveries: Sequence[str] = ()):
        self.pipeline = pipeline
        self.labels = list(labels)
        self.counts = counts
        self.clean = clean
        self.stop_words = sorted(set(stop_words))
        self.word_safe = word_safe
        self.deliveries = list(deliveries)

    def tokens(self, text: Column | str) -> Column:
        return model_tokens(text, self.clean, self.stop_words, self.word_safe)

    @classmethod
    def fit(cls, corpus: DataFrame, clean: bool = False, stop_words: Sequence[str] = (),
            word_safe: bool = False) -> "SentimentModel":
        """Train on rows with non-null text and a non-negative label; other rows are skipped."""
        counts = count_terms(corpus, clean=clean, stop_words=stop_words, word_safe=word_safe)
        counts = write_table(counts, run_dir(corpus.sparkSession, "term_counts"))
        return cls(*fit_pipeline(counts), counts, clean, stop_words, word_safe)

    def learn(self, corpus: DataFrame, delivery: str) -> "SentimentModel":
        """A model that has also learned ``corpus``, without reading the earlier ones again.

        ``delivery`` names the corpus; a delivery learned before adds nothing.
        """
        if delivery in self.deliveries:
            return self
        new = count_terms(corpus, clean=self.clean, stop_words=self.stop_words, word_safe=self.word_safe)
        counts = write_table(add_counts(self.counts.unionByName(new)), run_dir(corpus.sparkSession, "term_counts"))
        return SentimentModel(*fit_pipeline(counts), counts, self.clean, self.stop_words, self.word_safe,
                              [*self.deliveries, delivery])

    def settings(self) -> dict:
        return {"version": FORMAT_VERSION, "labels": self.labels, "clean": self.clean, "stop_words": self.stop_words,
                "word_safe": self.word_safe, "deliveries": self.deliveries}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save, replacing any model at ``path``; errors are raised, never swallowed.

        The settings are written last and name the files they belong to, so an
        interrupted save never pairs new weights with old labels.
        """
        name = uuid.uuid4().hex
        self.pipeline.save(f"{path}/pipeline-{name}")
        self.counts.write.parquet(f"{path}/counts-{name}")
        settings = spark.createDataFrame([(json.dumps({**self.settings(), "name": name}),)], "settings STRING")
        settings.coalesce(1).write.mode("overwrite").text(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        settings = json.loads(spark.read.text(f"{path}/settings").first()[0])
        if settings.get("version") != FORMAT_VERSION:
            raise ValueError(f"unsupported model format {settings.get('version')!r} at {path}")
        counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{path}/counts-{settings['name']}")
        return cls(PipelineModel.load(f"{path}/pipeline-{settings['name']}"), settings["labels"], counts, settings["clean"],
                   settings["stop_words"], settings["word_safe"], settings["deliveries"])

    def predict(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Score each row's text, keeping the input columns.

        Adds ``raw_prediction`` and ``probability`` (arrays in class order),
        ``prediction`` (class index) and ``predicted_label``. Null text gives
        null scores. Works on streaming DataFrames too.
        """
        text = F.col(text_col)
        staged = df.withColumn(_TOKENS, F.coalesce(self.tokens(text), empty_strings()))
        scored = self.pipeline.transform(staged)
        labels = F.array(*[F.lit(v) for v in self.labels])
        missing = text.isNull()

        def unless_missing(c: Column) -> Column:
            return F.when(~missing, c)

        return scored.select(
            *[F.col(c) for c in df.columns],
            unless_missing(vector_to_array(F.col(_RAW))).alias("raw_prediction"),
            unless_missing(vector_to_array(F.col(_PROBABILITY))).alias("probability"),
            unless_missing(F.col(_PREDICTION)).alias("prediction"),
            unless_missing(F.element_at(labels, F.col(_PREDICTION).cast("int") + 1)).alias("predicted_label"),
        )

    def report(self) -> DataFrame:
        """The model's parameters as a table: one row per class and per bucket any class uses.

        Columns: label, bucket, docs (n_c), tokens (T_c), token_count (t_cj, 0
        allowed), log_prior and log_likelihood. The class-by-bucket grid comes
        from pivoting the few classes into columns.
        """
        rows = F.col("bucket").isNull()
        per_class = self.counts.groupBy("label").agg(
            F.sum(F.when(rows, F.col("n"))).alias("docs"), F.sum(F.when(rows, 0).otherwise(F.col("n"))).alias("tokens"))
        wide = self.counts.where(~rows).groupBy("bucket").pivot("label", self.labels).agg(F.sum("n"))
        grid = wide.select("bucket", F.inline(F.array(*[
            F.struct(F.lit(v).alias("label"), F.coalesce(F.col(f"`{v}`"), F.lit(0).cast("long")).alias("token_count"))
            for v in self.labels
        ])))
        n_total = F.sum("docs").over(Window.partitionBy())
        stats = per_class.select(
            "label", "docs", "tokens",
            F.log((F.col("docs") + 1) / (n_total + F.lit(len(self.labels)))).alias("log_prior"),
        )
        return grid.join(F.broadcast(stats), "label").select(
            F.col("label").cast("int"), "bucket", "docs", "tokens", "token_count", "log_prior",
            F.log((F.col("token_count") + 1) / (F.col("tokens") + F.lit(NUM_FEATURES))).alias("log_likelihood"),
        )


def evaluate_holdout(corpus: DataFrame, folds: int = 5) -> DataFrame:
    """Train on rows whose id is not divisible by ``folds``, score the rest, count (label, predicted)."""
    rows = valid_training_rows(corpus)
    held = (F.col("tweet_id") % folds) == 0
    model = SentimentModel.fit(rows.where(~held))
    scored = model.predict(rows.where(held).select("label", "text"))
    return scored.groupBy("label", "predicted_label").agg(F.count(F.lit(1)).alias("rows"))


def predict_unseen(corpus: DataFrame, folds: int = 5, clean: bool = False, stop_words: Sequence[str] = ()) -> DataFrame:
    """Every valid training row with the scores of a model that has not seen it.

    A row's fold is its id modulo ``folds``; it is scored by the model of the
    other folds. The corpus is counted once, per fold, and scored once. Adds
    ``scores``, an array of (label, raw) in label order, and ``predicted_label``;
    both are null if the other folds hold no rows.
    """
    rows = valid_training_rows(corpus).withColumn("fold", F.pmod("tweet_id", F.lit(folds)).cast("int"))
    counts = write_table(count_terms(rows, "fold", clean=clean, stop_words=stop_words),
                         run_dir(corpus.sparkSession, "term_counts"))
    held = sorted(r[0] for r in counts.select("fold").distinct().collect())
    staged = rows.withColumn(_TOKENS, model_tokens("text", clean, stop_words))
    scored = hashing_tf(_TOKENS, _FEATURES).transform(staged)
    scores = F.lit(None).cast("array<struct<label: int, raw: double>>")
    for fold in held if len(held) > 1 else []:
        pipeline, labels = fit_pipeline(add_counts(counts.where(F.col("fold") != fold)))
        bayes = pipeline.stages[1]
        scored = bayes.copy({bayes.rawPredictionCol: f"{_RAW}_{fold}", bayes.probabilityCol: "", bayes.predictionCol: ""}).transform(scored)
        of_fold = F.arrays_zip(F.array(*map(F.lit, labels)).alias("label"), vector_to_array(F.col(f"{_RAW}_{fold}")).alias("raw"))
        scores = F.when(F.col("fold") == fold, of_fold).otherwise(scores)
    # The first of the highest scores belongs to the lowest label.
    best = F.element_at(F.array_sort("scores", lambda a, b: F.when(a["raw"] > b["raw"], -1).when(
        a["raw"] < b["raw"], 1).otherwise(a["label"] - b["label"])), 1)["label"]
    return scored.select(*rows.columns, scores.alias("scores")).withColumn("predicted_label", best)


def find_mislabeled(corpus: DataFrame, folds: int = 5) -> DataFrame:
    """Training tweets that a model trained without them labels differently.

    ``margin`` is how far the predicted label's score lies above the tweet's own
    (null if that model does not know the label); ``rows`` counts equal rows.
    """
    doubtful = predict_unseen(corpus, folds).where(F.col("predicted_label") != F.col("label"))

    def raw(label: Column) -> Column:
        return F.get(F.filter("scores", lambda s: s["label"] == label), F.lit(0))["raw"]

    margin = raw(F.col("predicted_label")) - raw(F.col("label"))
    return doubtful.withColumn("margin", margin).groupBy("tweet_id", "label", "text").agg(
        F.min("predicted_label").alias("predicted_label"), F.min("margin").alias("margin"), F.count(F.lit(1)).alias("rows"))


def compare_preparations(corpus: DataFrame, stop_words: Sequence[str], folds: int = 5) -> DataFrame:
    """Cross-validated precision and recall per label, for models on raw and on cleaned tokens.

    Each row is predicted by a model trained on the other folds. Without rows to
    train on, nothing is predicted.
    """
    counts = [predict_unseen(corpus, folds, clean, stop_words if clean else ()).groupBy(
        F.lit(name).alias("preparation"), "label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
        for name, clean in (("raw", False), ("clean", True))]
    hit = F.when(F.col("label") == F.col("predicted_label"), F.col("n")).otherwise(0)
    views = F.array(F.struct(F.col("label").alias("of"), F.col("n").alias("rows"), F.lit(0).alias("predicted"), hit.alias("correct")),
                    F.struct(F.col("predicted_label").alias("of"), F.lit(0).alias("rows"), F.col("n").alias("predicted"),
                             F.lit(0).alias("correct")))
    per_label = reduce(DataFrame.unionByName, counts).select("preparation", F.inline(views)).where("of IS NOT NULL")
    sums = per_label.groupBy("preparation", F.col("of").alias("label")).agg(
        *(F.sum(c).cast("long").alias(c) for c in ("rows", "predicted", "correct")))
    return sums.select("*", F.try_divide("correct", "predicted").alias("precision"),
                       F.try_divide("correct", "rows").alias("recall"))
