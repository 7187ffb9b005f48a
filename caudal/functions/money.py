"""Money expressions: signed amounts, conditional sums, exact means, display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.schema import INFLOW, OUTFLOW, REPORT_MONEY

# A decimal number: optional sign, digits with at most one point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def signed_amount(direction: Column, amount: Column) -> Column:
    """+amount for an inflow, -amount for any other direction, null or unknown included."""
    return F.when(direction == INFLOW, amount).otherwise(-amount)


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum of amount over rows meeting condition; other rows add 0.

    A group with no matching row sums to 0; a group whose every contribution
    is a null amount sums to null, as ``SUM(CASE WHEN .. THEN x ELSE 0 END)``.
    """
    return F.sum(F.when(condition, amount).otherwise(F.lit(0)))


def inflow_total(direction: Column, amount: Column) -> Column:
    return sum_if(direction == INFLOW, amount)


def outflow_total(direction: Column, amount: Column) -> Column:
    return sum_if(direction == OUTFLOW, amount)


def net_total(direction: Column, amount: Column) -> Column:
    """Sum of signed amounts: unknown directions are subtracted but are not outflow."""
    return F.sum(signed_amount(direction, amount))


def report_money(col: Column) -> Column:
    """Cast a money total to the reported decimal(38,2)."""
    return col.cast(REPORT_MONEY)


def rounded_mean(total: Column, count: Column) -> Column:
    """total / count rounded to cents with halves away from zero, computed exactly.

    Integer arithmetic on cents avoids the double rounding of decimal
    division, whose scale shrinks to six digits for wide totals.  Null when
    the total is null or the count is 0.
    """
    cents = (total * 100).cast("decimal(38,0)")
    doubled = F.abs(cents) * 2 + count
    divisor = count * 2
    # doubled - pmod(doubled, divisor) is a multiple of divisor, so the
    # division below is exact and yields floor(doubled / divisor).
    quotient = (doubled - F.pmod(doubled, divisor)) / divisor
    magnitude = quotient / 100
    return F.when(count > 0, F.when(cents < 0, -magnitude).otherwise(magnitude).cast(REPORT_MONEY))


def parse_amount(text: Column, pad: str = r"[ \t]") -> Column:
    """Amount text to decimal(15,2), or null when it is not a decimal number.

    Surrounding characters matching ``pad`` are removed first.  The value is
    rounded to cents with halves away from zero; one that needs more than 13
    integer digits is null.
    """
    trimmed = F.regexp_replace(text, rf"^{pad}+|{pad}+\z", "")
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("decimal(15,2)"))


def format_money(amount: Column, symbol: str, width: int = 18) -> Column:
    """Symbol, then the amount with comma thousands and two decimals, left-padded to width."""
    return F.concat(F.lit(symbol), F.format_string(f"%{width}s", F.format_number(amount, 2)))
