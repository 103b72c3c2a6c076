"""Reference SQL for the reports: plain SQL over tables registered under their
names (``city_readings``, ``country_readings``, ...).  Tests run it on DuckDB
and compare it with the Spark jobs."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
