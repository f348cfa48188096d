"""Registry of jobs runnable by name: the public functions in each package's `jobs` module."""

from starsmith.loads import jobs as loads
from starsmith.plans import jobs as plans
from starsmith.profiling import jobs as profiling
from starsmith.quality import jobs as quality
from starsmith.reports import jobs as reports
from starsmith.streaming import jobs as streaming
