"""Operators that prepare text, pages and embeddings for language-model
training: archives, token counts, duplicate removal, filtering and sharding.

Every operator takes and returns DataFrames; ``queries`` applies them with
production parameters to a folder of tables.
"""
