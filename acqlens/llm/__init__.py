"""Training-corpus preparation: scoring, deduplication, cleaning, mixing, sharding and packing of text."""
