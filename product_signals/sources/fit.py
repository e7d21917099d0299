"""Values turned into their declared type only where they fit it: nothing is rounded, cut or shifted.

A value that doesn't fit becomes NULL, so a caller tells it from a missing one by the stored value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that a cast reads as written; Spark's own casts also take years alone as dates and words as numbers.
_TEXT = {
    T.LongType: r"^\s*[+-]?[0-9]+\s*$",
    T.DoubleType: r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$",
    T.DateType: r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$",
    T.TimestampType: r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\s*$",
    T.BooleanType: r"(?i)^\s*(true|false)\s*$",
}
NESTED = (T.ArrayType, T.MapType, T.StructType, T.BinaryType, T.VariantType)


def fitted(value: Column, stored: T.DataType, declared: T.DataType) -> Column:
    """``value`` of type ``stored`` as type ``declared``, or NULL where it doesn't fit."""
    if stored == declared:
        return value
    if isinstance(stored, NESTED):
        return F.lit(None).cast(declared)
    if isinstance(declared, T.StringType):
        return value.cast(declared)
    if isinstance(stored, T.StringType):
        read = F.when(value.rlike(_TEXT[type(declared)]), F.trim(value).try_cast(declared))
        return F.when(F.abs(read) < float("inf"), read) if isinstance(declared, T.DoubleType) else read
    if isinstance(declared, T.BooleanType) and isinstance(stored, T.NumericType):
        return F.when(value.isin(0, 1), value == 1)
    numbers = isinstance(stored, T.NumericType) and isinstance(declared, T.NumericType)
    times = (T.DateType, T.TimestampType, T.TimestampNTZType)
    if not numbers and not (isinstance(stored, times) and isinstance(declared, times)):
        return F.lit(None).cast(declared)
    if isinstance(declared, T.DoubleType):
        return value.cast(declared)
    turned = value.try_cast(declared)
    return F.when(turned.try_cast(stored) == value, turned)
