"""Reference queries in DuckDB SQL for the jobs that produce exact results."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Return the contents of ``<name>.sql``."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
