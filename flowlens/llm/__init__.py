"""Operators that prepare text for language-model training, and their jobs over a folder of tables."""

import sys

from ..session import ship_by_value

# Functions of this package run inside Python workers; they travel with the task, so
# executors need no copy of the package.
ship_by_value(sys.modules[__name__])
