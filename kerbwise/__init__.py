"""kerbwise: Spark jobs for roadworks permit analytics.

Monthly permit events, street geometries, property links and the organisation register become
work lists, street disruption scores weighted by road-network busyness, sector reports, archives
and data-quality checks, all as DataFrame plans that Spark distributes.
"""

import sys

from pyspark import cloudpickle

# Ship the package's code with the Python functions Spark sends to executors, so executors
# need no separate installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
