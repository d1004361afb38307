"""Text corpus preparation for language model training, from web archives to packed token ids.

Documents have the columns ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``. Operators that add
columns preserve every input row, including duplicates, and overwrite input columns of the same name. Operators that
build a new table ignore any columns they do not reference. Empty input produces an empty result.
"""
