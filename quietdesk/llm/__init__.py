"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, mix and tokenize.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. Unless documented
otherwise:

- other columns pass through, but an output column overwrites an input column of the same name;
- a null ``doc_id`` is treated as a valid id and sorts last;
- texts are processed in full, without truncation;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
