"""Text corpus preprocessing for language-model training.

Operators that annotate rows return the input columns listed in ``keep`` (all by default), followed
by their output columns, which replace any input columns of the same name. Filters preserve the
input columns. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
