"""Reference DuckDB queries that define each job's expected output in tests.

Each query is in the ``sql`` folder next to its job. They favour obvious correctness over speed.
"""

from importlib.resources import files


def expected_sql(package: str, name: str) -> str:
    """Return the query for job `name` in `package`. It reads views named after the tables."""
    shared_views = (
        files("almoner.jobs").joinpath("sql", "shared_views.sql").read_text("utf-8")
    )
    query = files(package).joinpath("sql", f"{name}.sql").read_text("utf-8")
    return f"{shared_views}SELECT * FROM (\n{query})"
