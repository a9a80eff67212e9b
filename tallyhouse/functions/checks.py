"""Row-level validation. ``reason`` names a row's first failed check, or is null if all pass."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MAX_TEXT_LENGTH, TableSpec

STATUS_OK = 200


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_failure_reason(**conditions: Column) -> Column:
    """Return the name of the first failure condition that is true, or null."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )


def too_long(spec: TableSpec) -> Column:
    """Check whether any of the table's length-limited columns exceeds ``MAX_TEXT_LENGTH``."""
    return any_of(F.length(name) > MAX_TEXT_LENGTH for name in spec.bounded_text)


def request_failed(status_code: Column) -> Column:
    """Check whether a profile request timed out (null status) or returned an error."""
    return ~status_code.eqNullSafe(STATUS_OK)
