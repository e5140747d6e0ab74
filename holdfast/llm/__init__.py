"""Text preprocessing for language-model training: filtering, deduplication, tokenization, sharding and packing.

Nothing else in Holdfast depends on this package. It has two kinds of operators:

* Row operators add columns to every input row. They overwrite columns with the same names and
  pass all others through, so duplicate rows get the same result.
* Corpus operators return a new DataFrame keyed by ``doc_id`` or ``conv_id``. They read
  only the columns that they specify and ignore any other input columns.

Null text is always treated as an empty string, and texts are always processed in full.
"""
