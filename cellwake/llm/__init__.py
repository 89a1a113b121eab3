"""Text corpus preprocessing for language-model training.

Every operator is a function of DataFrames. Documents have ``doc_id`` and ``text`` columns; other
columns may have any names. Null text is treated as empty, and empty input gives an empty result.
Operators that score documents independently process every row. Cross-document operators use one
row per id, as defined by ``corpus.deduplicate_by_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
