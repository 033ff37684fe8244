"""Operators that prepare text for language-model training.

Each module holds one operator over documents or web pages; the functions in
`queries` apply them to the tables of a folder.  Nothing outside this package
imports it.
"""
