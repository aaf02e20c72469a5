"""Text preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise,
null text is treated as empty, empty input produces empty output, extra columns are passed through,
and output columns overwrite input columns of the same name.
"""
