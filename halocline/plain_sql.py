"""Reference queries that define each job's expected result in plain DuckDB SQL, not optimized for scale.

The queries live in the ``sql`` directories next to the jobs, and the tests compare each job's output with
its query. They expect each table to be registered as a view of the same name.
"""

from importlib.resources import files

_SQL_DIRS = (files("halocline.plans") / "sql", files("halocline.streaming") / "sql")
_SHARED_VIEWS_PATH = _SQL_DIRS[0] / "shared_views.sql"


def with_shared_views(query: str) -> str:
    """Combine the shared view definitions and ``query`` into a single statement."""
    return f"{_SHARED_VIEWS_PATH.read_text('utf-8')}SELECT * FROM (\n{query})"


def load_statements() -> dict[str, str]:
    """Load each job's complete SQL statement, keyed by job name."""
    sql_files = {
        file.name: file
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
        if file != _SHARED_VIEWS_PATH
    }
    return {
        name.removesuffix(".sql"): with_shared_views(sql_files[name].read_text("utf-8"))
        for name in sorted(sql_files)
    }
