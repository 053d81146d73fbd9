"""Column expressions: decoding, tokenizers, the tweet cleaner, envelopes, hashing and UTC time."""
