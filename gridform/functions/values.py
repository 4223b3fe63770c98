"""Column expressions for null handling, number parsing and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "inf" and Java literals such as "1f" and "0x1p3".
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through averages."""
    return F.nanvl(number, F.lit(None).cast("double"))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are kept."""
    return F.when(text != "", text)


def has_driver_and_team() -> Column:
    """Return whether `driver` and `team` are both non-null and non-empty. The result is never null."""
    driver, team = F.col("driver"), F.col("team")
    return driver.isNotNull() & team.isNotNull() & (driver != "") & (team != "")


def entry_count() -> Column:
    """Return the size of the `entries` array, or 0 if it is null."""
    return F.coalesce(F.array_size("entries"), F.lit(0))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Anything else becomes null so that it cannot corrupt averages."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide `numerator` by `denominator`, returning 0 for null inputs or a zero denominator."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_half_even(number: Column, decimals: int = 2) -> Column:
    """Round the scaled double, as NumPy does. `bround` rounds the decimal representation, which differs at 1.015."""
    scale = 10**decimals
    return F.rint(number * scale) / scale


def percent_label(probability: Column) -> Column:
    """Format a probability as a percentage with one decimal place, such as '87.3%'."""
    percent = round_half_even(probability * 100, decimals=1)
    return F.concat(percent.cast("decimal(4,1)").cast("string"), F.lit("%"))
