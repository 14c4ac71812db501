"""Vector arithmetic on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, transform, try_divide, zip_with

from playledger.functions.columns import zero_if_null


def dot(left: str, right: str) -> Column:
    """Compute the dot product, which equals cosine similarity for unit vectors."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def divide_by_scalar(vector: str, divisor: str) -> Column:
    """Divide each element by a scalar, returning all zeros if the divisor is 0."""
    return transform(vector, lambda x: zero_if_null(try_divide(x, divisor)))
