"""Document spans, represented as structs with a ``start`` and an exclusive ``stop``."""

from pyspark.sql import DataFrame


def merge_spans(df: DataFrame, column: str) -> DataFrame:
    """Sort the array of spans in ``column`` and merge overlapping or adjacent spans.

    Starts and stops are sorted independently; a gap occurs where a start exceeds the previous stop.
    """
    other_cols = [name for name in df.columns if name != column]
    sorted_bounds = (
        f"sort_array({column}.start) AS starts",
        f"sort_array({column}.stop) AS stops",
    )
    return (
        df.selectExpr(*other_cols, *sorted_bounds)
        .selectExpr(
            *other_cols,
            "filter(starts, (start, n) -> nvl(start > get(stops, n - 1), true)) AS start",
            "filter(stops, (stop, n) -> nvl(get(starts, n + 1) > stop, true)) AS stop",
        )
        .selectExpr(
            *other_cols,
            f"zip_with(start, stop, (a, b) -> (a AS start, b AS stop)) {column}",
        )
    )
