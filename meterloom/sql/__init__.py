"""DuckDB reference queries for the reports, written independently of the Spark jobs.

Each package keeps its queries in a ``sql`` folder, and the tests compare job output against their
results. The queries favour readability over scalability.
"""

from importlib.resources import files


def load_statements(package: str) -> dict[str, str]:
    """Load a package's SQL statements by name, prepending the shared definitions to each."""
    definitions = files(__name__).joinpath("definitions.sql").read_text("utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{definitions}SELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sorted(
            files(package).joinpath("sql").iterdir(), key=lambda file: file.name
        )
    }
