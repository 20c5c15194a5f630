"""Text corpus preprocessing for language model training.

Filter (``url_filter``, ``line_frequency``, ``language``), deduplicate (``exact_dedup``, ``near_dedup``), scrub
(``personal_data``, ``secret_scan``) and convert to model input (``byte_bpe``, ``token_store``, ``packing``).

Operators take a DataFrame of documents with a ``text`` column and, where rows need an identifier, an integer
``doc_id``. Unless documented otherwise, they handle edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes become the replacement character.
- Texts are never truncated, regardless of length.
- Null or duplicate ids and rows are allowed. Each row still gets its own result.
- Empty input produces an empty DataFrame with the usual schema.
- Other columns may have any name. An output column replaces a passthrough column of the same name.
"""
