"""Find small templates in large image collections with Spark."""

import sys

from pyspark import cloudpickle

from patchscout.settings import Region, SearchSettings, scale_range

# Pickle task code by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Region", "SearchSettings", "scale_range"]
