"""Independent DuckDB SQL implementations of the queries, used as references in tests.

Each statement is stored in the `sql` directory of its query's package and named after the query.
It references the input tables by name and may use the CTEs defined in `shared.sql`.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a statement so that it can run standalone."""
    shared_ctes = (_PACKAGE / "shared.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"


def load_equivalent_sql() -> dict[str, str]:
    """Return standalone SQL keyed by query name, for queries with deterministic results."""
    return {
        path.stem: prepend_shared_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }
