"""Lookup of job functions by name across the plan modules."""

from __future__ import annotations

from epicast.plans import early_warning, extracts, features, forecasts, models, streams, surveillance, weather

MODULES = [surveillance, early_warning, extracts, features, weather, forecasts, models, streams]


def job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
