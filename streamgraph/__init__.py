"""streamgraph: graph partitioning and event-stream counting on Spark DataFrames.

Graphs: load edge lists, build Laplacians, compute spectral embeddings and eigengaps,
and find communities by spectral and power iteration clustering. Streams: estimate
ones over a sliding window with DGIM sketches and track trending items with
exponentially decaying weights, on tables and on Structured Streaming, each with an
exact counterpart to measure it against.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so the grouped-map and
# Arrow helpers run on executors where the package is not installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
