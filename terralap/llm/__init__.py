"""Prepares text and embeddings for training language models.

A *corpus* is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless an operator says
otherwise, null text is treated as empty, ids may be null or duplicated, duplicate rows are separate
documents, other columns are ignored regardless of name, and empty input yields empty output.
"""

from terralap.session import register_pickle_by_value

register_pickle_by_value(__name__)
