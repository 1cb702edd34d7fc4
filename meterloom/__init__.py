"""Prepare building telemetry at scale with PySpark.

Long-format readings from CSV files, workbooks or tables are cleaned, validated, time-corrected and
pivoted into one wide-format export per device. See the README for an overview of the packages.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
