"""Phishing detection for large e-mail tables, as Spark jobs.

``functions`` holds column expressions, ``operators`` DataFrame transformations and model
fitting, ``sources`` readers and writers, ``plans`` the batch jobs that orchestrate them, and
``streaming`` the streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers that run on executors are serialised with their tasks.
# Executors then need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
