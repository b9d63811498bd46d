"""Operators that prepare a document corpus for training a language model.

Documents have an integer ``doc_id`` and a ``text``; mixing and packing also need a ``source``. An operator
that adds columns to its input replaces any column of the same name and passes the others through.
"""
