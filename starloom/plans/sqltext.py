"""Assemble reference SQL from named parts.

Each job keeps a reference statement beside its code, written for an
embedded SQL engine (DuckDB) over the raw source tables registered as views
under their own names.  Shared stages (calendar, dimensions, facts) are
named parts; a statement is its parts as a ``WITH`` list plus a final query.
"""

from __future__ import annotations


def with_parts(parts: list[tuple[str, str]], final: str) -> str:
    """``WITH name AS (sql), ... final``; later parts may read earlier ones."""
    seen: set[str] = set()
    items = []
    for name, sql in parts:
        if name in seen:
            continue
        seen.add(name)
        items.append(f"{name} AS (\n{sql.strip()}\n)")
    return "WITH " + ",\n".join(items) + "\n" + final.strip() + "\n"
