"""Index of the reference SQL kept beside each job, by job name."""

from __future__ import annotations

from careops.operators import (
    attendance,
    attribution,
    causes,
    collection,
    dashboard,
    followup,
    measures,
    profile,
    quality,
    ranking,
    revenue,
    staffing,
    views,
)


def _collect(*modules) -> dict[str, str]:
    out = {}
    for module in modules:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out


REFERENCE_SQL: dict[str, str] = _collect(
    profile, revenue, attendance, attribution, quality, ranking, measures, dashboard, views, collection, staffing,
    followup, causes,
)
