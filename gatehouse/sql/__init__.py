"""Reference SQL queries for validating job output with DuckDB on small datasets.

Each query is in the ``sql`` directory next to its job. Queries reference tables by name and may
use the shared CTEs and column lists defined here.
"""

import re
from importlib.resources import files

from gatehouse.schemas import CLEAN_COLUMNS, FIELD_COLUMNS, WIRE_NAMES

# Shared CTEs in dependency order: each may reference earlier ones.
_RELATIONS = (
    "message_objects",
    "decoded_messages",
    "checked_messages",
    "accepted_messages",
    "winning_messages",
    "partitioned_objects",
    "decoded_partitions",
    "checked_partitions",
    "mended_rejects",
    "checked_repairs",
    "csv_records",
    "checked_export",
    "checked_log",
    "account_attempts",
    "addressed_attempts",
    "successful_logins",
    "marked_logins",
    "attack_ranges",
    "private_links",
    "dictionaries",
)

# CTEs built from the checked_records.sql template, mapped to their source relations.
_CHECKED_SOURCES = {
    "checked_messages": "decoded_messages",
    "checked_partitions": "decoded_partitions",
    "checked_repairs": "mended_rejects",
    "checked_export": "csv_records",
    "checked_log": "login_log",
}

# CTEs that reuse another CTE's SQL with a different source.
_REPEATED = {
    "partitioned_objects": (
        "message_objects",
        "login_messages",
        "partitioned_messages",
    ),
    "decoded_partitions": (
        "decoded_messages",
        "message_objects",
        "partitioned_objects",
    ),
}

_LISTS = {
    "{clean_columns}": ", ".join(CLEAN_COLUMNS),
    "{field_columns}": ", ".join(FIELD_COLUMNS),
    "{wire_names}": str(list(WIRE_NAMES)),
}


def _read_relation_sql(name: str) -> str:
    if name in _CHECKED_SOURCES:
        return _read_relation_sql("checked_records").replace(
            "{records}", _CHECKED_SOURCES[name]
        )
    if name in _REPEATED:
        base_relation, *sources = _REPEATED[name]
        return _read_relation_sql(base_relation).replace(*sources)
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")


def load_statement(package: str, name: str) -> str:
    """Load ``sql/<name>.sql`` from a package and prepend the CTEs it depends on."""
    body = files(package).joinpath("sql").joinpath(f"{name}.sql").read_text("utf-8")
    query = f"result AS (\n{body})\nSELECT * FROM result"
    for relation in reversed(_RELATIONS):
        if re.search(rf"\b{relation}\b", query):
            query = f"{relation} AS MATERIALIZED (\n{_read_relation_sql(relation)}),\n{query}"
    for placeholder, columns in _LISTS.items():
        query = query.replace(placeholder, columns)
    return f"WITH {query}"
