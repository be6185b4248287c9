"""Prepare text corpora for language-model training: extract, filter, deduplicate and pack.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators read only the columns they
specify. When an operator passes its input columns through, output columns overwrite any with the
same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
