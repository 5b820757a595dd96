"""Column expressions for short arrays, such as those with one element per month."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    explode_outer,
    lit,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType


def prefix_sums(values: Column | str, data_type: DataType) -> Column:
    """Return the prefix sums of ``values`` as an array of ``data_type``, with a leading 0."""

    def append_sum(acc: Column, value: Column) -> Column:
        return array_append(
            acc, (element_at(acc, -1) + zeroifnull(value)).cast(data_type)
        )

    return aggregate(values, lit([0]).cast(ArrayType(data_type)), append_sum)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``expr`` in a generator so Catalyst won't inline it into later filters."""
    return explode_outer(array(expr))
