"""Prepare a text corpus for training: filtering, deduplication, scanning, search and mixing.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, extra columns pass through, a result column replaces an input column
of the same name, and empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
