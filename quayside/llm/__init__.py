"""Text preprocessing for language model training: deduplication, filtering, scanning and tokenization.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. It reads
no other columns unless documented, so extra columns may have any name. Null text is treated as empty,
and empty input produces an empty result. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that Spark ships this package's code with each job and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
