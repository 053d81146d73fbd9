"""What posts are about: groups of posts that use the same words."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.plans.workspace import write_table


def find_themes(posts: DataFrame, path: str, themes: int = 20, words: int = 10, vocabulary: int = 2048,
                seed: int = 11) -> DataFrame:
    """Group ``posts`` (``post_id``, ``tokens``) into at most ``themes`` themes and describe each one.

    Posts are compared by their words, rare ones weighing more (TF-IDF), and
    clustered by k-means on the angle between them. All posts take part; only the
    ``vocabulary`` most used words count, and posts with none of these stay
    together. Returns theme (from 1, largest first), posts and words: those that
    set the theme apart from the average post, most typical first. Each post's
    theme goes to ``path``/posts; a post without tokens has none.
    """
    schema = "theme INT, posts BIGINT, words ARRAY<STRING>"
    worded = write_table(posts.where(F.size("tokens") > 0).select("post_id", "tokens"), f"{path}/tokens")
    if worded.isEmpty():
        return posts.sparkSession.createDataFrame([], schema)
    counter = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=vocabulary, binary=True).fit(worded)
    counted = counter.transform(worded)
    weighed = IDF(inputCol="counts", outputCol="weighed").fit(counted).transform(counted)
    # A small constant component gives posts without a counted word a direction too.
    whole = VectorAssembler(inputCols=["weighed", "constant"], outputCol="features").transform(
        weighed.withColumn("constant", F.lit(0.01)))
    # Written, so that the passes of k-means reread the vectors instead of counting words again.
    vectors = write_table(whole.select("post_id", "features"), f"{path}/vectors")
    model = KMeans(k=themes, seed=seed, distanceMeasure="cosine", predictionCol="cluster").fit(vectors)

    assigned = model.transform(vectors).select("post_id", "cluster")
    sizes = dict(map(tuple, assigned.groupBy("cluster").count().collect()))  # at most one row per theme
    order = sorted(sizes, key=lambda cluster: (-sizes[cluster], cluster))
    number = F.element_at(F.create_map(*(F.lit(x) for i, cluster in enumerate(order, 1) for x in (cluster, i))), F.col("cluster"))
    write_table(assigned.select("post_id", number.alias("theme")), f"{path}/posts")

    centres = np.array(model.clusterCenters())[:, :-1]
    average = np.average(centres[order], axis=0, weights=[sizes[cluster] for cluster in order])
    found = []
    for i, cluster in enumerate(order, 1):
        typical = centres[cluster] - average
        best = [j for j in np.argsort(-typical, kind="stable")[:words] if typical[j] > 0]
        found.append((i, sizes[cluster], [counter.vocabulary[j] for j in best]))
    return posts.sparkSession.createDataFrame(found, schema)
