"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with a string column `text`. Operators that compare
documents also require an integer `doc_id`. Output columns overwrite existing columns of the same
name, and all other columns are preserved. Nothing else in the library imports this package.
"""
