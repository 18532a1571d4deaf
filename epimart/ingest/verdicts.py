"""Validation status codes for landed responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
BAD_RESULT = "bad_result"
NO_ROWS = "no_rows"


def request_succeeded() -> Column:
    """Check whether the response has a non-error HTTP status (below 400)."""
    return F.col("http_status") < 400
