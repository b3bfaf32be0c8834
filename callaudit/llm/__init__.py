"""Prepare a corpus for training a language model: extract, filter, deduplicate, redact and tokenize.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` and a `text` column
and ignore all other columns. Null text is treated as empty, and empty input produces empty output.
A *word* is a maximal sequence of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""
