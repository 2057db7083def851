"""Operators that prepare document collections for language-model training.

Each module holds one operator that works on any DataFrame with an id and a text
column; `queries` applies the operators to the tables of a folder. Nothing else in
the library imports this subpackage.
"""
