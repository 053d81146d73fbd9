"""DataFrame-in, DataFrame-out jobs: search, bus archive, corpus, sentiment, trends and publishing."""
