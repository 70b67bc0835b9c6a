"""Preparation of text corpora for language-model training: cleaning, deduplication and tokenisation.

Operators take a DataFrame of documents with a long `doc_id` and a string `text`. Unless documented
otherwise, they ignore all other columns, regardless of name. Null text is treated as empty, and invalid
UTF-8 bytes are replaced with U+FFFD. Empty input produces an empty result.

The package is pickled by value, so neither it nor the tokenizer files need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
