"""DuckDB statements that state what a job returns, kept beside each job.

Each ``<job>.sql`` file in a plan package is one statement over the landed
tables registered as views under their own names. Tests run it and compare the
rows with the Spark job.
"""

from __future__ import annotations

from importlib import resources

PLAN_PACKAGES = ("sales", "forms", "finance", "storage", "exports", "marketplace", "quality", "web", "streams", "holdings")


def reference_sql() -> dict[str, str]:
    """Job name → DuckDB statement, for every job that has one."""
    out: dict[str, str] = {}
    for pkg in PLAN_PACKAGES:
        try:
            folder = resources.files(f"niaga.plans.{pkg}")
        except ModuleNotFoundError:
            continue
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
