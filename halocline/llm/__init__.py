"""Turn a raw corpus into training data for language models.

Operators take a DataFrame and read columns by name: ``doc_id`` and ``text`` for documents, ``url`` and
``html`` for pages. Unless documented otherwise, they preserve all input rows (including duplicates) and
columns, and append their output columns. An output column replaces an input column of the same name; no other
names are reserved. Empty input gives an empty result. `halocline.llm.jobs` runs them on a directory of tables.
"""
