"""Text preprocessing for LLM training: identification, filtering, deduplication, formatting and encoding.

Each operator has its own module, and ``tillgrid.llm.queries`` applies them to a directory of tables. Nothing
outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that the code ships with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
