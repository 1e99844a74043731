"""Preparing text corpora for language-model training.

One module per operation: main-text extraction from web pages, secret scans, revisit
resolution in web archives, toxicity scores, source mixing, resharding, chat formatting and
repair, near-copy groups, quality rules, test-set decontamination, spelling variants and
language identification. ``jobs`` applies each of them to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their tasks: only the driver needs this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
