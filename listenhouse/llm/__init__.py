"""Text corpus preparation for language model training. Nothing else in the library imports this.

A corpus is any DataFrame with a bigint `doc_id` and a string `text`. Operators read only the
columns they explicitly reference, so additional columns can have any name.
"""
