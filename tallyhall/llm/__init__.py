"""Text corpus preparation for language model training.

Document operators read the `doc_id` and `text` columns and ignore all others, regardless of their
names. Null text is treated as empty, and text is never truncated. Each operator documents how it
handles ties and duplicate rows. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
