"""Preparing text corpora for training language models.

Operators over documents, web pages and embeddings: quality scoring, near-duplicate
grouping, source mixing, web archives, personal data and secret detection, tokenising
and token counts. Each module holds one operator; `queries` applies them to the
tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
