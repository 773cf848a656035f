"""Operators that prepare text corpora for training language models.

Nothing outside this package imports it, so it can be left out of an
installation that only runs the table jobs.
"""
