"""Operators that turn a raw corpus into training data for language models.

Each module implements one operator, and ``queries`` applies them to a warehouse. All follow these conventions:

* Every input row is a separate document, even if ids are null or duplicated.
* Null text is treated as empty, and long text is never truncated.
* Empty input produces an empty result.
* Extra columns pass through, but a result column overwrites an input column with the same name.

The NumPy code is pickled by value and shipped with the job, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
