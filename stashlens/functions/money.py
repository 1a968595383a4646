"""Exact monetary arithmetic: sum in minor units, divide last and round once."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stashlens.defaults import HORIZON_MONTHS, MARGIN, MINOR_PER_MAJOR

MONEY = "decimal(38,2)"
MINOR_TOTAL = "decimal(32,0)"

_DIGIT_BITS = 21
_DIGIT_BASE = 1 << _DIGIT_BITS


def exact_sum(amount: Column) -> Column:
    """Sum 64-bit amounts into a total that may exceed 64 bits; return 0 if all are null.

    Summing a wide decimal allocates for every row. Summing the amount's three base-2^21 digits
    separately uses only primitive longs and supports four trillion rows per group without overflow.
    Non-integer amounts are rejected at analysis time; see ``ledger_sum``.
    """
    amount = amount.bitwiseOR(F.lit(0).cast("bigint"))
    high = F.shiftright(amount, 2 * _DIGIT_BITS)
    middle = F.shiftright(amount, _DIGIT_BITS).bitwiseAND(_DIGIT_BASE - 1)
    low = amount.bitwiseAND(_DIGIT_BASE - 1)
    total = (
        F.sum(high).cast("decimal(19,0)") * _DIGIT_BASE + F.sum(middle)
    ) * _DIGIT_BASE
    return F.zeroifnull(total + F.sum(low)).cast(MINOR_TOTAL)


def get_decimal_scale(df: DataFrame, column: str) -> int:
    data_type = df.schema[column].dataType
    return data_type.scale if isinstance(data_type, DecimalType) else 0


def ledger_sum(txns: DataFrame, amount: Column) -> Column:
    """Sum ledger amounts, using ``exact_sum`` for integers and preserving the scale of decimals."""
    if not isinstance(txns.schema["amount_minor"].dataType, DecimalType):
        return exact_sum(amount)
    # Reserve seven digits of precision so that later multiplications do not reduce the scale.
    return F.zeroifnull(F.sum(amount)).cast(
        f"decimal(31,{get_decimal_scale(txns, 'amount_minor')})"
    )


def to_major_units(
    amount_minor: Column, minor_per_major: int = MINOR_PER_MAJOR, input_scale: int = 0
) -> Column:
    """Convert minor units with scale ``input_scale`` to exact major units with scale at least 2."""
    places = len(str(minor_per_major)) - 1
    if minor_per_major != 10**places:
        raise ValueError(
            f"minor_per_major must be a power of ten, not {minor_per_major}."
        )
    amount_major = amount_minor * F.lit(Decimal(1).scaleb(-places))
    return amount_major.cast(f"decimal(38,{max(places + input_scale, 2)})")


def safe_divide(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide by an integer, rounding half away from zero; return 0 unless the divisor is positive.

    Spark first rounds a decimal quotient to its result scale, which can turn a near tie into a tie.
    Adding half the divisor and using integer division avoids this double rounding.
    """
    divisor = F.when(divisor > 0, divisor)
    numerator = F.abs(dividend * F.lit(Decimal(2 * 10**places))) + divisor
    magnitude = _integer_divide(numerator, divisor * F.lit(Decimal(2)))
    quotient = (
        magnitude
        * F.when(dividend < 0, -1).otherwise(1)
        * F.lit(Decimal(1).scaleb(-places))
    )
    return F.zeroifnull(quotient).cast(f"decimal(38,{places})")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Use 64-bit integer division, falling back to slower decimal division on overflow."""
    bigint_quotient = F.call_function(
        "div", dividend.try_cast("bigint"), divisor.try_cast("bigint")
    )
    return F.coalesce(
        bigint_quotient, ((dividend - dividend % divisor) / divisor).cast(MINOR_TOTAL)
    )


def annualised_profit(
    deposits_minor: Column,
    months: Column,
    margin: Decimal = MARGIN,
    horizon_months: int = HORIZON_MONTHS,
) -> Column:
    """Project profit over the horizon, in major units, from mean monthly deposits.

    The result is 0.00 if there are no deposits or ``months`` is null or not positive.
    """
    factor = Fraction(str(margin)) * horizon_months / MINOR_PER_MAJOR
    return safe_divide(
        deposits_minor * F.lit(Decimal(factor.numerator)),
        months * F.lit(Decimal(factor.denominator)),
        places=2,
    )
