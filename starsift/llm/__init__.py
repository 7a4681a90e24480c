"""Text preprocessing for language model training: filtering, deduplication, scanning, archiving and tokenization.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value with each task, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
