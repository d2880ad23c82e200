"""Operators that turn a raw text corpus into training data for a language model.

The operators take a table of documents with `doc_id` and `text` columns; `main_text` extracts that text from web
pages. Nothing else in the library depends on this package.
"""

from bounceback.session import register_pickle_by_value

register_pickle_by_value(__name__)
