"""Profiling, taxonomic classification and abundance estimation of DNA reads on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so executors need numpy and
# pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
