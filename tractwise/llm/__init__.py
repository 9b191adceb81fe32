"""Operators that prepare a text corpus for training language models.

They are independent of the territorial jobs, and nothing else in the library imports them.
"""
