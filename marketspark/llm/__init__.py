"""Text corpus preparation for language models: filtering, deduplication, mixing and tokenization.

Unless documented otherwise, operators take documents with an integer ``doc_id`` and a ``text``
column. Null text is treated as empty. Added columns replace input columns of the same name, and all
other columns pass through regardless of their names. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
