"""Operations of a training-data pipeline over tables of documents and web pages.

Functions that run on executors are sent with their code, so the nodes need
the libraries (numpy, pandas, pyarrow, tokenizers) but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
