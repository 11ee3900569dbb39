"""Column expressions for reporting the validation checks that a row fails."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, explode, when


def collect_failed_checks(**conditions: Column) -> Column:
    """Return an array of the check names whose failure condition is true. A null condition counts as a pass."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def evaluate_once(column: Column) -> Column:
    """Wrap a column in a generator so that Spark evaluates it only once per row.

    Predicate pushdown inlines a column's full expression into every filter on it, but never crosses a generator.
    """
    return explode(array(column))
