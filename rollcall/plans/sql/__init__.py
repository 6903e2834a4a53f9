"""DuckDB reference queries that define each exact plan's result over the tables in a data folder.

The queries favor simplicity over scalability, so they serve as an independent check of the
Spark code.
"""

import re
from importlib.resources import files

# CTEs available to the queries, in dependency order: each may reference earlier ones.
_SHARED_CTES = (
    "fetched_users",
    "parsed_messages",
    "parsed_fetches",
    "latest_profiles",
    "clustered_rows",
)


def load_statement(name: str) -> str:
    """Load the query in ``<name>.sql``, including the shared CTEs it needs."""
    return with_shared_ctes(_text(name))


def with_shared_ctes(query: str) -> str:
    """Prepend the definitions of the shared CTEs that a query depends on."""
    definitions: list[str] = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b{name}\b", "\n".join([query, *definitions])):
            body = _text(f"shared_{name}").replace(
                "{user_leaves}", _text("shared_user_leaves")
            )
            definitions.insert(0, f"{name} AS MATERIALIZED (\n{body})")
    if not definitions:
        return query
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{query})"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
