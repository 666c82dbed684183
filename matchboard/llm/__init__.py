"""Jobs that prepare a text corpus for language-model training.

Functions that run in Python workers are shipped with their code, so executors need
numpy, pyarrow and tokenizers but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
