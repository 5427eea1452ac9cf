"""Operators that turn crawled text into language-model training data.

Each module holds one operator with its own general interface;
:mod:`stovetop.llm.queries` applies them to whole tables.  Nothing outside
this package imports it.
"""
