"""Makes a report's reference SQL runnable over the raw extracts alone.

Report SQL refers to ``silver_<table>``, which this prefixes as common table
expressions, and to the gold tables, which have to be registered under their
names.
"""

from __future__ import annotations

from claimlake.operators.silver import SILVER_SQL


def standalone(query: str) -> str:
    ctes = [f"silver_{name} AS ({sql})" for name, sql in SILVER_SQL.items()]
    body = query.strip()
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def all_reference_sql() -> dict[str, str]:
    """Runnable reference SQL per report name: every ``*_SQL`` report constant."""
    from claimlake.operators import clinical, kpis, quality, revenue
    from claimlake.plans import refresh
    from claimlake.streaming import jobs

    out = {}
    for module in (kpis, clinical, quality, revenue, jobs, refresh):
        for name in dir(module):
            value = getattr(module, name)
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[:-4].lower()] = standalone(value)
    return out
