"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents: filtering,
redaction, deduplication, scoring or mixing. `queries` applies them to a
folder of tables, and `corpus_pipeline` at the repository top chains five.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so that executors need no
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
