"""Reference SQL (DuckDB dialect) stating what each job returns, over the
stored tables registered as views under their own names. Tests run it beside
the Spark job and compare the two."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()

# DuckDB tests NaN by its text form: its isnan() can be folded away from
# Parquet column statistics that leave NaN out.
