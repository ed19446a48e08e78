"""Exact integer arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

_WEIGHT_METADATA_KEY = "counts_incidents"


def as_weight(count: Column) -> Column:
    """The column `n`, marked as the number of incidents that its row stands for."""
    return count.alias("n", metadata={_WEIGHT_METADATA_KEY: True})


def is_weighted(df: DataFrame) -> bool:
    """Return whether `df` has an `n` column tagged by `as_weight`. An untagged `n` is an ordinary user column."""
    return "n" in df.columns and _WEIGHT_METADATA_KEY in df.schema["n"].metadata


def parse_int32(text: Column) -> Column:
    """Parse a signed 32-bit integer from ASCII digits, allowing surrounding spaces. Returns null if invalid."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without floating-point error. Returns null if the divisor is 0."""
    divisor = lit(divisor)
    return call_function("div", dividend, when(divisor != 0, divisor))


def widen_count(count: Column | str) -> Column:
    """Cast a count to `decimal(38,0)`, since products of counts overflow 64 bits on large tables."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def sum_if(condition: Column, count: Column | str = "n") -> Column:
    """Sum `count` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(
        when(condition, col(count) if isinstance(count, str) else count).otherwise(0)
    )
