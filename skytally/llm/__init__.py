"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` columns. It reads no other
columns, so additional columns may have any name.
"""
