"""Operators that prepare text corpora for training language models.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``; the ``corpus`` module documents how all operators
handle edge cases. ``queries`` applies each operator to a data directory. Nothing else in the library depends on this
package.
"""
