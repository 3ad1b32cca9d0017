"""Text and embedding preprocessing for language model training: filtering, deduplication, mixing and packing.

Documents have the columns ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``; vectors have
``vec_id`` and ``embedding``. Extra columns are allowed under any name. Operators that return one narrow row
per input row ignore them. Operators that return full documents pass them through unchanged, except that
an added column overwrites an existing column of the same name.
"""
