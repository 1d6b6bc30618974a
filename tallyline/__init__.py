"""tallyline: account-lifecycle analytics for a B2B subscription product, on Spark.

Loads daily account snapshots and product-database change extracts idempotently, rebuilds
account state at a point in time, resolves duplicate accounts into companies, classifies
signups, and computes funnels, cohorts, adoption stages, monthly KPIs, search-traffic reports
and data checks, all as DataFrame plans.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's worker-side functions (UDF bodies) inside each task, so executors do not
# need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
