"""Operators that prepare a text corpus for language-model training.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text``
(others are ignored or carried along untouched) and returns a DataFrame.
``queries`` applies them to a folder of tables.  Nothing outside this
subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the task, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
