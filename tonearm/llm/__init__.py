"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. They
share these conventions, and each operator's docstring describes how they apply:

* Null text is treated as an empty string, and text is never truncated.
* Each row is a document. Its `doc_id` may be null or duplicated; rows are never merged silently.
* Other columns are ignored or passed through. Output columns overwrite those of the same name.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
