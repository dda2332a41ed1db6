"""Registry of jobs by name. A job is a public function in a `jobs` module taking a SparkSession and a source path."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelworks.plans.audits import jobs as audit_jobs
from funnelworks.plans.loads import jobs as load_jobs
from funnelworks.plans.models import jobs as model_jobs
from funnelworks.plans.reports import jobs as report_jobs
from funnelworks.plans.snapshot import jobs as snapshot_jobs
from funnelworks.streaming import jobs as streaming_jobs

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        snapshot_jobs,
        load_jobs,
        audit_jobs,
        report_jobs,
        model_jobs,
        streaming_jobs,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
