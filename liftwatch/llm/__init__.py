"""Operators that prepare text corpora, chats and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
