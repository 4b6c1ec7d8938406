"""Text corpus preprocessing for language model training.

Operators take a *documents* DataFrame with an integer `doc_id`, a `text`, and any other columns.
Null text is treated as empty, ids may be null or duplicated, and words are delimited by ASCII
whitespace. Output columns overwrite input columns of the same name; temporary columns never
collide with input columns. Empty input produces an empty result.
"""
