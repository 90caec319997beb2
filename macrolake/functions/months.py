"""Monthly windows per economy. The fact table has gaps, so frames count months, not rows."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from macrolake.functions.dates import key_month_number


def economy_month_window(*partition_cols: str) -> WindowSpec:
    """Build a month-ordered window by economy and `partition_cols`; range frames are in months."""
    return Window.partitionBy("economy_id", *partition_cols).orderBy(key_month_number())


def lag_months(value: Column | str, months: int) -> Column:
    """Return the economy's value `months` calendar months earlier, or null if it has no row."""
    return F.first(value).over(economy_month_window().rangeBetween(-months, -months))
