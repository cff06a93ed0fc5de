"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents, with an integer ``doc_id`` and a string ``text``, and
return the same rows with columns added. Other columns pass through, but an existing column with the
same name as an added one is overwritten. Null text is treated as empty unless otherwise documented.
"""
