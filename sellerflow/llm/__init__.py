"""Corpus preparation for language-model training: one module per operator.

Each module holds an operator on DataFrames with a general interface, and one job over a folder of tables
that applies it to a whole table. Nothing else in the library imports this package.
"""
