"""Large array literals. Each is sent to Spark as a single string, because `lit` makes one call per element."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _constant_array(values: Iterable[object], element_type: str) -> Column:
    return F.array_remove(F.split(F.lit(" ".join(map(str, values))), " "), "").cast(
        f"array<{element_type}>"
    )


def long_array(values: Iterable[int]) -> Column:
    return _constant_array(values, "bigint")


def double_array(values: Iterable[float]) -> Column:
    return _constant_array(values, "double")


def date_array(values: Iterable[date]) -> Column:
    return _constant_array(values, "date")
