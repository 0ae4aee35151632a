"""DuckDB SQL stating what each query returns with its default parameters, used to test
the Spark jobs.  Each file is named after the query it describes and reads the landed
tables as views under their own names."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
