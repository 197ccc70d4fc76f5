"""Row-level expressions composed entirely of built-in Spark functions.

Each helper takes column names or SQL expressions and returns a SQL string for ``selectExpr``, ``where`` or ``F.expr``.
Strings are used because building a large Column one operator at a time takes hundreds of JVM calls, an overhead that a
streaming query would incur in every micro-batch.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, so that ``agg`` can be used like ``selectExpr``."""
    return [expr(expression) for expression in expressions]


def named(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a name-to-Column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a SQL string literal. The dollar sign is escaped because Spark would expand ``${...}``."""
    return (
        "'"
        + text.translate({ord("\\"): r"\\", ord("'"): r"\'", ord("$"): r"\u0024"})
        + "'"
    )
