"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with a `text` column and, where rows must be identified,
an integer `doc_id`. The rest of the library does not depend on this package.
"""
