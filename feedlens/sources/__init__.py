"""Readers for the feed tables and streams, the raw CSV record parser, and the batched-publish transport."""
