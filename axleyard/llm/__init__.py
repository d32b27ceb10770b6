"""Text corpus preparation for language-model training. No other subpackage depends on this one.

Operators are generic DataFrame transformations; ``queries`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
