"""Arithmetic on vectors, represented as small fixed-length arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def build_vector(element_expr: str, dim: int) -> Column:
    """Build a vector from the SQL template `element_expr`, where `{i}` is the element index.

    Unrolling the elements instead of using `transform` keeps them eligible for codegen and
    allows aggregate expressions.
    """
    return expr(f"array({', '.join(element_expr.format(i=i) for i in range(dim))})")


def hashed_vector(col_name: str, dim: int) -> Column:
    """Hash a column into a deterministic pseudorandom vector with elements between -1 and 1."""
    return build_vector(f"xxhash64({col_name}, {{i}}) / pow(2, 63)", dim)


def norm(col_name: str, dim: int) -> Column:
    """Return the Euclidean norm of a vector column."""
    return sqrt(expr(" + ".join(f"pow({col_name}[{i}], 2)" for i in range(dim))))
