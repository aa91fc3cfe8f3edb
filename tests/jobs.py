"""The batch jobs that carry a SQL statement of their result, for the comparison tests."""

from __future__ import annotations

import importlib

MODULES = ("electronic", "order_text", "users", "combined", "operations", "codecs", "milestones")


def jobs_with_sql() -> list[tuple[str, str]]:
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"keyflow.plans.{m}")
        for name in dir(mod):
            if not name.startswith("_") and callable(getattr(mod, name)) and hasattr(mod, name.upper() + "_SQL"):
                out.append((m, name))
    return sorted(out)


def job(module: str, name: str):
    mod = importlib.import_module(f"keyflow.plans.{module}")
    return getattr(mod, name), getattr(mod, name.upper() + "_SQL")
