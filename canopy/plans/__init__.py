"""Enrollment jobs built from the generic operators, with reference SQL for checking them."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over tables registered as views.

    A file whose first line is ``-- uses: a, b`` is prefixed with those files,
    which hold shared ``WITH`` clauses.
    """
    text = resources.files("canopy.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        deps = [d.strip() for d in first.split(":", 1)[1].split(",") if d.strip()]
        prefix = "\n".join(reference_sql(d) for d in deps)
        return prefix + "\n" + text
    return text


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL (shared WITH-clause files excluded)."""
    out = []
    for entry in resources.files("canopy.plans").joinpath("sql").iterdir():
        name = entry.name
        if name.endswith(".sql"):
            body = entry.read_text(encoding="utf-8").lstrip()
            if not body.startswith("-- shared"):
                out.append(name[:-4])
    return sorted(out)
