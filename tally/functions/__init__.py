"""Column expressions shared by the jobs. All of them run inside the JVM."""

from tally.functions.tokens import split_tokens
from tally.functions.urls import (
    HOST_PATTERN,
    invalid_reason,
    url_group,
    url_host,
    url_item,
    url_prefix,
)
from tally.functions.calendar import utc_date
from tally.functions.slices import even_slice

__all__ = [
    "HOST_PATTERN",
    "even_slice",
    "invalid_reason",
    "split_tokens",
    "url_group",
    "url_host",
    "url_item",
    "url_prefix",
    "utc_date",
]
