"""Reference SQL for the jobs, written for DuckDB over the landing tables.

Each ``<job>.sql`` states in plain SQL what the Spark job of the same name
returns; tests run both and compare. Files starting with ``_`` hold shared
common-table-expression prefixes, spliced in where a query names them in
braces (``{checks}`` is ``_checks.sql``).
"""

from __future__ import annotations

from importlib import resources

_PREFIXES = ("validated", "elements", "ingest", "checks", "ingest_outcome", "merge", "grid")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def _body(name: str) -> str:
    lines = [ln for ln in _text(f"_{name}.sql").splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def reference_sql(job: str) -> str:
    """The DuckDB SQL of ``job`` with its shared prefixes filled in."""
    sql = _text(f"{job}.sql")
    for prefix in _PREFIXES:
        marker = "{" + prefix + "}"
        if marker in sql:
            sql = sql.replace(marker, _body(prefix))
    for prefix in _PREFIXES:
        # Prefixes may name later prefixes too.
        marker = "{" + prefix + "}"
        if marker in sql:
            sql = sql.replace(marker, _body(prefix))
    return sql


def jobs_with_sql() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
