"""Operators that prepare text corpora for language-model training.

``jobs`` applies each operator to the document and page tables.
"""
