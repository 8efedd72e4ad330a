"""Reference implementations of the exact queries in DuckDB SQL.

The statements are in each package's `sql` folder. They are written for readability rather than
performance, and the tests compare the Spark results against them.
"""

from importlib.resources import files


def load_statement(package: str, name: str) -> str:
    """Load a package's SQL statement `name`, ready to run on views named after the tables."""
    return with_shared_ctes(read_statement_text(package, name))


def read_statement_text(package: str, name: str) -> str:
    """Read a statement's SQL without the shared CTEs, for statements that do not need them."""
    return (files(package) / "sql" / f"{name}.sql").read_text("utf-8")


def list_statements(package: str) -> list[str]:
    """Return the sorted names of a package's SQL statements."""
    return sorted(
        file.name.removesuffix(".sql") for file in (files(package) / "sql").iterdir()
    )


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as `items` and `listens`, to `query`."""
    ctes = (files("listenhouse") / "terms.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"
