"""Every job by name, for the command line: the functions of the plan modules whose names end in ``_job``."""

from __future__ import annotations

from scholarisk.plans import (canonical, maintenance, model_features, monitoring, reporting, rule_path,
                              saved_reports, sheets, streams, training)

JOBS = {
    name.removesuffix("_job"): job
    for module in (canonical, maintenance, model_features, monitoring, reporting, rule_path, saved_reports, sheets, streams, training)
    for name, job in vars(module).items()
    if name.endswith("_job") and not name.startswith("_") and job.__module__ == module.__name__
}
