"""Column expressions for timestamps, JSON documents, strings and predicates. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a column name or SQL expression string to a Column. Columns are returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression
