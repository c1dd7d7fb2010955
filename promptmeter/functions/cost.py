"""Cost of a model call."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def request_cost(tokens_in, tokens_out, price_per_1k) -> Column:
    """(tokens_in + tokens_out) / 1000 * price, rounded half up to 5 decimals.

    The arithmetic runs on decimals, so ties round the way a person expects
    (15 tokens at 0.003 give 0.00005) rather than the way binary floats do.
    No step before the last rounds: the types hold every digit of the product.
    ``price_per_1k`` is a number, a decimal string or a Column.
    """
    if isinstance(price_per_1k, Column):
        price = price_per_1k.cast("decimal(12,8)")
    else:
        price = F.lit(Decimal(str(price_per_1k))).cast("decimal(12,8)")
    tokens = (_col(tokens_in).cast("decimal(19,0)") + _col(tokens_out).cast("decimal(19,0)"))
    return F.round(tokens * price * F.lit(Decimal("0.001")), 5).cast("double")
