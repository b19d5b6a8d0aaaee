"""Stable hashing for fold assignment.

MD5 is used rather than Spark's ``hash`` so that any engine reproduces the folds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """First 8 hex digits of MD5 of the UTF-8 text, as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def fold_of(emp_id, folds: int = 5, salt: str = "fold:") -> Column:
    emp_id = F.col(emp_id) if isinstance(emp_id, str) else emp_id
    return (md5_prefix_int(F.concat(F.lit(salt), emp_id.cast("string"))) % folds).cast("int")
