"""Operators that prepare text corpora for training language models.

The input is a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text
is treated as empty, and invalid UTF-8 bytes as U+FFFD. Texts are always processed in full.
Nothing else in the library depends on this subpackage.
"""

from crosstab_metrics.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
