"""fuelcast: Spark jobs that test which signals predict fuel-price movements.

The package reads raw news, price, climate and survey files, builds monthly and
yearly series, scores text, joins survey waves and compares classifiers by
cross-validated AUC. It also routes over edge tables and grids and tracks the
hidden cells of many entities from noisy readings, in batch or as a stream.

Layout:
    sources    readers with fixed schemas, line parsers with quarantine, sinks
    functions  column expressions (text folding, URL repair, dates, scores)
    operators  DataFrame -> DataFrame building blocks
    plans      named jobs over a folder of input tables
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python-side helpers (pandas UDFs, grouped-map functions) are pickled by value,
# so executors run them without having this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
