"""Multi-level aggregation in a single pass, using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, grouping_id, when


def aggregate_by_level(
    df: DataFrame,
    level_column: str,
    levels: Mapping[str, Sequence[str]],
    **measures: Column
) -> DataFrame:
    """Aggregate at each level, recording the level's name in ``level_column``.

    Columns that a level does not group by are null; ``level_column`` distinguishes these from nulls
    in the data. Spark copies each row once per level, so pass pre-aggregated input.
    """
    columns = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )

    def is_level(level: Sequence[str]) -> Column:
        grouping_bits = "".join("0" if column in level else "1" for column in columns)
        return grouping_id() == int(grouping_bits, 2)

    level_name = coalesce(
        *(when(is_level(level), name) for name, level in levels.items())
    )
    grouped = df.groupingSets([list(level) for level in levels.values()], *columns)
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return grouped.agg(level_name.alias(level_column), *aggregates).select(
        level_column, *columns, *measures
    )
