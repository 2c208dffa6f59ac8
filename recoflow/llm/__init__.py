"""Operators for preparing language-model training data from text tables.

Each module holds one operator and, at its end, the job that applies it to a
folder of tables. Documents have columns doc_id, text, lang, source, n_chars.
"""
