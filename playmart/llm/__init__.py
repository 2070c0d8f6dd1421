"""Operators that turn a crawl into training data for language models.

Operators that annotate rows preserve the input columns and append their own. An input column is
replaced if it has the same name as an appended one.

These operators run Python on the executors. Their code is pickled by value with each task, so
executors need numpy, pyarrow, xxhash, zstandard and tokenizers but not playmart.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
