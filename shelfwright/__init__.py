"""Shelfwright: plan, harvest, clean and export a wholesaler's product catalogue on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few Python helpers used in tasks are serialised with them, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
