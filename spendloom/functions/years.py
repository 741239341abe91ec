"""Row-wise detection of runs of consecutive years (gaps and islands)."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def find_year_runs(conditions: Mapping[str, Column]) -> Column:
    """Return maximal runs of years whose condition is true as ``(first_year, last_year)`` structs, oldest first."""
    years = F.array_compact(
        F.array(
            *(
                F.when(condition, int(year))
                for year, condition in sorted(conditions.items())
            )
        )
    )
    run_starts = F.filter(years, lambda year: ~F.array_contains(years, year - 1))
    run_ends = F.filter(years, lambda year: ~F.array_contains(years, year + 1))
    return F.arrays_zip(run_starts, run_ends).cast(
        "array<struct<first_year:string,last_year:string>>"
    )
