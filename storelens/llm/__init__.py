"""Preparation of training text: deduplication, quality, language, tokens, packing, shards.

Every operator takes a DataFrame of documents (an id and a text column, other columns are
ignored) and returns a DataFrame. A null text counts as empty unless an operator says
otherwise; an empty table gives an empty result with the same columns.
"""
