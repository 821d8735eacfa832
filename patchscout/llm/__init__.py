"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators handle edge cases consistently:

* Null text is treated as an empty string, and text is never truncated.
* Row-wise operators (``language``, ``toxicity``, ``secrets``, ``imatch``) preserve all rows and
  columns. An output column overwrites any input column with the same name.
* Operators that relate rows by id (``minhash``, ``repeats``, ``language_model``, ``mixing``,
  ``neighbors``) read only the columns they specify, drop rows with a null id, and deduplicate
  by id; see :func:`patchscout.llm.corpus.deduplicate_by_id`.
* An empty input produces an empty result with the usual schema.
"""
