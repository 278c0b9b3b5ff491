"""Text corpus preparation for LLM training: extract, filter, deduplicate, decontaminate, mix and shard.

Each module implements one operator and documents its algorithm. ``queries`` applies the operators to the corpus
tables. The rest of Tidemill does not depend on this subpackage.
"""
