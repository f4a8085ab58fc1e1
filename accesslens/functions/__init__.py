"""Column functions: built-in Spark expressions that run inside whole-stage codegen."""

from accesslens.functions.keys import node_key
from accesslens.functions.statements import (
    column_refs,
    malformed_reason,
    statement_refs,
    table_ref,
)
from accesslens.functions.text import (
    normalize_name,
    statement_template,
    strip_controls,
)
from accesslens.functions.timestamps import (
    hour_start,
    parse_log_timestamp,
    truncate_to_second,
    utc_date,
)

__all__ = [
    "column_refs",
    "hour_start",
    "malformed_reason",
    "node_key",
    "normalize_name",
    "parse_log_timestamp",
    "statement_refs",
    "statement_template",
    "strip_controls",
    "table_ref",
    "truncate_to_second",
    "utc_date",
]
