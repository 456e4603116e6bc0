"""Reference SQL definitions of the queries, run with DuckDB against the same tables.

The definitions live in each package's ``sql`` folder. They are written for clarity rather than
scale, and the tests compare the Spark jobs against them. A file that starts with ``-- uses: a, b``
can reference the definitions ``a`` and ``b`` as tables.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and its dependencies as one self-contained statement."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return prepend_sql_dependencies(path.read_text(encoding="utf-8"))


def prepend_sql_dependencies(statement: str) -> str:
    """Prepend the definitions named in a statement's ``-- uses:`` directive as CTEs."""
    first_line, _, body = statement.strip().partition("\n")
    if not first_line.startswith(_USES_DIRECTIVE):
        return statement
    names = [
        name.strip() for name in first_line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(f"{name} AS (\n{load_sql_definition(name)}\n)" for name in names)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
