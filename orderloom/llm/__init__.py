"""Prepare text for language-model training: extract, filter, deduplicate, mask and pack.

A document table has an integer ``doc_id`` and a ``text`` column. Unless an operator documents
otherwise, null text is treated as empty, null ids sort last, every input row gets a result even if
it is a duplicate, other columns are ignored or passed through regardless of their names, and empty
input produces an empty result. Texts are always processed in full.
"""
