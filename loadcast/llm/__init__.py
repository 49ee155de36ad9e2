"""Operators that turn a raw text corpus into training data for language models.

Requires the package's ``llm`` extra. The rest of the library does not import this subpackage.
"""
