"""feedlens: Spark jobs for a social feed of short texts.

Envelopes on a topic bus, search over stored and streaming feeds, tweet
cleaning, and a Naive Bayes sentiment model, all as DataFrame, Structured
Streaming and Spark ML plans. Named jobs live in ``feedlens.plans``.
"""
