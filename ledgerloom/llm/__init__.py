"""Prepare text corpora for language-model training.

The rest of the library does not depend on this package. Its task code is pickled by value and
shipped with each job, so executors need only NumPy, PyArrow, xxhash, tokenizers and pyahocorasick.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
