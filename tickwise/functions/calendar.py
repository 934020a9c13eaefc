"""Weekly collection-run arithmetic.

Run k is the Friday 2000-01-07 + 7k days, at 23:00 UTC; a bar is due in the run
of the Friday on or after its date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_RUN_FRIDAY = "2000-01-07"


def due_run(d: Column) -> Column:
    """Run id of the Friday on or after date d."""
    days = F.datediff(d, F.lit(FIRST_RUN_FRIDAY).cast("date"))
    # Fridays are multiples of 7 days from the first run; round the offset up.
    return F.ceil(days.cast("double") / F.lit(7.0)).cast("long")
