"""Structured Streaming over the payment topic: decoding, enrichment,
rejects and the scoring sink."""
