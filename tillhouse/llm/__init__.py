"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with a bigint `doc_id` and a string `text`. Unless its
docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- other columns are passed through, but an output column overwrites one with the same name;
- empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library imports this package.
"""
