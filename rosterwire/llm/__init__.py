"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. See its README for what each operator does and how it scales.
"""
