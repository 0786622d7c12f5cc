"""Reference implementations of the built-in queries, in DuckDB SQL over the same sources.

The statements favor clarity over speed, and the tests compare each query with its reference.
Files listed in a `-- uses:` line become common table expressions (CTEs). A `{{name}}` placeholder
inlines another file's SQL, which then resolves against the tables in scope at that point.
"""

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def build_statement(name: str) -> str:
    """Build the complete SQL for a statement, including its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: "\n" + _text(match[1]), _read_sql_file(name)
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _read_sql_file(name), re.MULTILINE)
    direct_deps = header[1].split(", ") if header else []
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))
