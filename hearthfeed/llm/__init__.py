"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Document operators read the `doc_id` and `text`
columns. Other columns may have any name; when an operator passes its input columns through, the columns
it adds overwrite any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
