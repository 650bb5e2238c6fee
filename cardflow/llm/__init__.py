"""Operators that turn crawled text into training data for language models.

Documents are rows with `doc_id` and `text` columns. Annotation operators preserve all input rows
and columns, but overwrite any column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
