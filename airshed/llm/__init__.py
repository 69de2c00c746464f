"""Training-data operators: text extraction, quality, deduplication, privacy, packing and archives."""

import sys

from pyspark import cloudpickle

# Ship this package's code with the functions that use it, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
