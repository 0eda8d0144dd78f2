"""Text corpus preprocessing for language model training.

Operators read the `doc_id` (long) and `text` columns and ignore all others, regardless of name.
Unless documented otherwise, null text is treated as empty, text is never truncated, every input row
produces a result even if its id is null or duplicated, and empty input produces empty output.
Nothing else in the library depends on this package.
"""
