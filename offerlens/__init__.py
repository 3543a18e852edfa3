"""Retail price analytics on Spark: from scraped shop pages to forecasts and deal alerts."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so executors need numpy and pyarrow but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
