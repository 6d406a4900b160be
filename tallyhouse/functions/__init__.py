"""Column expressions shared across jobs. All use Spark built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so it is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter on it, but cannot inline a generator.
    """
    return F.explode(F.array(expression))
