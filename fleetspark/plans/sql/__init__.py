"""Reference SQL for the jobs, in DuckDB's dialect. Tests compare its results with job output.

``<job>.sql`` is a query over the input tables and the definitions in ``_shared.sql``. A first
line such as ``-- uses: current scoring`` also includes ``_current.sql`` and ``_scoring.sql``.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")


def with_definitions(query: str) -> str:
    """Wrap the query in the definitions it depends on to form a self-contained statement."""
    first_line = query.partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_USES_PREFIX).split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    for name in reversed(["shared", *dependencies]):
        query = f"{_read_sql(f'_{name}')}SELECT * FROM (\n{query}\n)"
    return query


def load_statements() -> dict[str, str]:
    """Load the available reference SQL statements, keyed by job name."""
    filenames = (
        path.name for path in files(__name__).iterdir() if not path.name.startswith("_")
    )
    job_names = sorted(name.removesuffix(".sql") for name in filenames)
    return {job_name: with_definitions(_read_sql(job_name)) for job_name in job_names}
