"""Prepare text corpora for language-model training: filtering, deduplication, mixing and encoding.

Operators read the `doc_id` and `text` columns, plus `source` for mixing. Reporting operators return
only their own columns, and filtering operators return the input columns unchanged, so extra input
columns can have any name. Null text is treated as empty.
"""

from marketlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
