"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with ``doc_id bigint`` and ``text string``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated, regardless of length;
- other columns are never read, so their names cannot collide; filters pass them through unchanged;
- empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with its tasks, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
