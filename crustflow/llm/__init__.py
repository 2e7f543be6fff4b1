"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of a data folder. Nothing outside this subpackage imports it.
"""
