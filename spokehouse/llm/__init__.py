"""Prepare text corpora for language-model training: extract, filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other columns
are ignored regardless of name, and null text is treated as empty. The rest of Spokehouse does not depend
on this package.
"""
