"""Training-data operators: filtering, mixing, tokenising, searching and scoring a text corpus.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code along, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
