"""Prepare text corpora for language-model training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame with ``doc_id`` and ``text`` (``url`` and ``html`` for web pages) and return its rows with
result columns added. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- duplicate rows are preserved and get identical results;
- empty input produces an empty result with the same columns;
- other columns pass through, unless overwritten by a result column of the same name.
"""
