"""Reference implementations of the queries in plain DuckDB SQL, not intended to scale.

The specs live in each package's ``sql`` folder. They document the semantics, and the tests compare the Spark jobs
against them. A spec may select from other specs by name. A ``-- reads X as Y`` directive substitutes X for the
extract Y in that spec and all of its dependencies.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_spec_names() -> list[str]:
    """Return the sorted names of all specs."""
    return sorted(_FILES)


def build_spec_sql(name: str) -> str:
    """Build a spec's SQL with its dependencies inlined as CTEs, so that it reads only the extracts."""
    if name not in _FILES:
        return f"SELECT * FROM {name}"
    sql = _FILES[name].read_text(encoding="utf-8")
    dependencies = {
        alias: source
        for source, alias in re.findall(r"^-- reads (\w+) as (\w+)$", sql, re.MULTILINE)
    }
    dependencies |= {
        table: table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
        if table in _FILES
    }
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{build_spec_sql(source)})"
        for alias, source in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
