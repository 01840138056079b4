"""Prepare text corpora for language models: filter, deduplicate, decontaminate, score, tokenize, pack and shard."""
