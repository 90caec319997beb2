"""Helpers for sanitizing URLs and error messages before they are stored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_TEXT_LIMIT = 1900

_REDACTED = "api_key=REDACTED"


def redact_url(url: Column | str) -> Column:
    """Redact the value of every `api_key` parameter in the URL."""
    return F.regexp_replace(url, r"api_key=[^&]*", _REDACTED)


def error_text(message: Column) -> Column:
    """Redact API keys and truncate the message to the log tables' length limit."""
    redacted = F.regexp_replace(message, r"api_key=[^&\s]*", _REDACTED)
    return F.substring(redacted, 1, ERROR_TEXT_LIMIT)


def exception_text(error: BaseException) -> Column:
    """Format a Python exception and sanitize it with `error_text`."""
    return error_text(F.lit(f"{type(error).__name__}: {error}"))
