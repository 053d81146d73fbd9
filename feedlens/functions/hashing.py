"""Hashed term-frequency features.

The classifier counts each row's tokens into ``NUM_FEATURES`` buckets with
Spark ML's ``HashingTF``: MurmurHash3 x86 32-bit, seed 42, of the token's UTF-8
bytes, taken non-negatively modulo the width. Models saved by older Spark
versions used a variant that mixes each leftover tail byte as a sign-extended
full block; Spark SQL's ``hash`` function still computes that variant, so the
legacy buckets are ``pmod(hash(token), width)``.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import col_of

# HashingTF's default width, which the classifier keeps.
NUM_FEATURES = 262144


def hashing_tf(tokens_col: str, features_col: str = "features", num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=tokens_col, outputCol=features_col, numFeatures=num_features)


def with_term_features(df: DataFrame, tokens_col: str, features_col: str = "features",
                       num_features: int = NUM_FEATURES) -> DataFrame:
    """Add a sparse term-count vector of ``tokens_col`` (rows with null tokens are not allowed)."""
    return hashing_tf(tokens_col, features_col, num_features).transform(df)


def sparse_entries(features: Column | str) -> Column:
    """A sparse vector's stored (bucket, tf) pairs, as array<struct<bucket INT, tf DOUBLE>>.

    Reads the vector's indices and values directly, never materialising the
    dense 262,144-wide form.
    """
    raw = F.unwrap_udt(col_of(features))
    return F.transform(
        F.arrays_zip(raw["indices"].alias("bucket"), raw["values"].alias("tf")),
        lambda e: F.struct(e["bucket"].cast("int").alias("bucket"), e["tf"].cast("double").alias("tf")),
    )



def legacy_bucket(token: Column | str, num_features: int = NUM_FEATURES) -> Column:
    """A token's bucket under the older term hash."""
    return F.pmod(F.hash(col_of(token)), F.lit(num_features)).cast("int")
