"""Text preprocessing for language model training: filtering, deduplication, scoring, sampling, mixing and tokenization.

Operators take *documents*: a DataFrame with a bigint ``doc_id`` and a ``text`` column. Some also need ``lang`` and
``source``. A *word* is a run of characters other than ASCII whitespace. See README.md in this directory.

All operators process texts of any length without truncation and return no rows for empty input. Each documents how it
handles nulls, empty texts, ties and duplicate rows. Unused columns never affect an operator, whatever their names.
"""
