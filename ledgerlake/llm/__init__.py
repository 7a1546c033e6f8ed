"""Jobs that prepare text for language-model training.

Archives, main-text extraction, quality models and rules, near duplicates,
benchmark decontamination, personal data, URL filtering, packing and sharding.
Each module holds a general operator over DataFrames and a job of
``(spark, tables_dir)`` that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the tasks that call them, so the
# executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
