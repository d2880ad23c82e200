"""Reference SQL specs that define the expected query results.

Each package has a `sql` folder with one DuckDB statement per result. The specs use the most direct
formulation regardless of its cost at scale, and the tests compare the Spark jobs against them. A first line of
`-- uses: a, b` declares dependencies on other specs, making them available as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.+)")


def find_spec_files() -> dict[str, Path]:
    """Return the path of every SQL spec, keyed by result name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_spec_sql(name: str) -> str:
    """Load the named spec with its dependencies inlined, so that it needs only the source tables."""
    return with_dependencies(find_spec_files()[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of `statement` as CTEs."""
    spec_files = find_spec_files()
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        uses_match = _USES_PATTERN.match(sql)
        for name in uses_match.group(1).split(", ") if uses_match else ():
            if name not in dependencies:
                body = spec_files[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
