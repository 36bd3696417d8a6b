"""Preparing text corpora for language-model training: token counts, secret
scans, page extraction, toxicity scores, sampled segmentations, duplicate
removal, similarity joins, quality rules, benchmark decontamination, phrase mining,
chat formatting and prefix trees of conversations."""

import sys

from pyspark import cloudpickle

# Functions travel with their tasks by value, so executors need the third-party
# libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
