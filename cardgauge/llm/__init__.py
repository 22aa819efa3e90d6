"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- each input row produces one output row, so an empty input produces an empty result;
- null text is treated as empty, and text is never truncated, regardless of length;
- rows with the same ``doc_id`` and ``text`` get the same result, and a null ``doc_id`` is treated as a regular id;
- other columns pass through, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
