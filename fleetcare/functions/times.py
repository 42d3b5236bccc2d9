"""Zone-less time literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(t: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with the same wall-clock value as `t`.

    Built from text, so neither the Python nor the Spark session time zone
    shifts it, which a datetime literal would be exposed to.
    """
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
