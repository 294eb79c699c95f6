"""Send this package's functions to Python workers by value.

Functions that run on executors are pickled whole, with the helpers they
call, instead of by module name. Workers then need no copy of the package,
and no archive has to be written to a folder that all of them can read.
"""

from __future__ import annotations

from pyspark import cloudpickle

import deedline


def ship_by_value() -> None:
    """Pickle every function of this package with its code from now on."""
    cloudpickle.register_pickle_by_value(deedline)
