"""Writers: path-based Parquet tables that grow one load partition at a time."""

from kilnflow.sinks.tables import (
    LoadTable,
    assert_same_schema,
    materialize_table,
    materialize_view,
    new_load_id,
    path_exists,
    read_current,
)

__all__ = [
    "LoadTable",
    "assert_same_schema",
    "materialize_table",
    "materialize_view",
    "new_load_id",
    "path_exists",
    "read_current",
]
