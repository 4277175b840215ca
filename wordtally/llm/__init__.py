"""Operators for preparing language-model training data.

Near-duplicate and line-level deduplication, benchmark decontamination,
toxicity scoring, source mixing, page text extraction, web archives, licence
scans, document fingerprints and token counts.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage run in Python workers.  Ship them by value so
# workers need only pyspark, numpy, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
