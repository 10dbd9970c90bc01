"""Operators for preparing a text corpus for language-model training.

Every module holds one operator on a ``documents`` table (doc_id, text, lang,
source, n_chars) or a ``pages`` table (page_id, url, html), plus the thin query
that applies it to a stored table.
"""
