"""Text corpus preprocessing for language-model training.

Each module defines one DataFrame operator, and :mod:`locuslake.llm.jobs` applies them to the
tables in an input directory. Unless documented otherwise, an operator returns one row per input
row, including duplicates, and no rows for an empty table. Input columns are preserved, except that
an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the per-task helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
