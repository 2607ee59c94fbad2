"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from farefence.plans import (
    audits,
    benchmarks,
    history,
    maintenance,
    models,
    pricing,
    reports,
    uploads,
)
from farefence.streaming import alerts, listings, peers

_BATCH = (pricing, audits, uploads, reports, benchmarks, history, models, maintenance)
_STREAMING = (listings, peers, alerts)

# A job is any public function whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_BATCH, *_STREAMING)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
