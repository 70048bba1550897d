"""Calendar parts of wall-clock incident times."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_part_columns(dates: Column) -> dict[str, Column]:
    """year, month, day of month, hour and minute of a TIMESTAMP_NTZ column.

    Reading TIMESTAMP_NTZ keeps the parts as written: 2015-03-08 02:30:00 has
    hour 2 in any session time zone. A NULL time gives NULL parts.
    """
    return {
        "year": F.year(dates).cast("int"),
        "month": F.month(dates).cast("int"),
        "day": F.dayofmonth(dates).cast("int"),
        "hour": F.hour(dates).cast("int"),
        "minute": F.minute(dates).cast("int"),
    }
