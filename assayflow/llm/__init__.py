"""Preparation of text corpora for training language models: filtering, deduplication,
packing, sharding, formatting and vector search, each as Spark jobs over whole tables."""
