"""Preparation of language-model training text as distributed Spark jobs.

Each module holds one operator over a table of documents or conversations;
``jobs`` holds the ready-made jobs over a folder of tables. Nothing outside this
package depends on it.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package travel with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
