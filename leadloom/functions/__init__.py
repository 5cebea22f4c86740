"""Column expressions used across the jobs."""

from leadloom.functions.text import (
    NA_TOKENS,
    WS,
    company_slug,
    drop_query,
    email_domain,
    first_name,
    last_name,
    lower_no_slash,
    na_to_null,
    strip_ws,
    without_trailing_slash,
)
from leadloom.functions.variant import (
    is_json_number,
    is_json_object,
    json_text,
    unwrap_value,
    variant_number,
)

__all__ = [
    "NA_TOKENS",
    "WS",
    "company_slug",
    "drop_query",
    "email_domain",
    "first_name",
    "is_json_number",
    "is_json_object",
    "json_text",
    "last_name",
    "lower_no_slash",
    "na_to_null",
    "strip_ws",
    "unwrap_value",
    "variant_number",
    "without_trailing_slash",
]
