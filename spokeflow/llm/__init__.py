"""Operators that prepare text corpora for training language models. Nothing else in the library imports them.

Unless documented otherwise, each function reads only the columns it names, treats null text as an empty
string, treats duplicate rows as separate documents, and returns no rows for empty input. A *word* is a sequence of
characters other than ASCII whitespace.
"""

from spokeflow.operators.workers import register_pickle_by_value

register_pickle_by_value(__name__)
