"""Helpers for array expressions and higher-order functions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, regardless of their size."""
    return F.from_json(F.lit(json.dumps(value)), F.lit(data_type))


def string_array_sql(columns: Iterable[str]) -> str:
    """Return SQL for an array of the given columns, each cast to string."""
    cast_exprs = ", ".join(f"string(`{column}`)" for column in columns)
    return f"CAST(array({cast_exprs}) AS array<string>)"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A plain column is not enough: the optimizer may inline it into a lambda in ``func``, where it
    would be re-evaluated for every element.
    """
    return F.get(F.transform(F.array(value), func), 0)


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs, evaluated in order."""
    expr = None
    for condition, result in cases:
        expr = (
            F.when(condition, result) if expr is None else expr.when(condition, result)
        )
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def array_indices(array: Column) -> Column:
    """Return the zero-based index of each element."""
    return F.transform(array, lambda element, index: index)


def first_occurrence_indices(array: Column) -> Column:
    """Return the index of the first occurrence of each element.

    Calling ``array_position`` per element would take quadratic time. Instead, this sorts the
    elements, repeats the first index across each run of equal values, and restores the input order.
    """

    def compute_first_indices(pairs: Column) -> Column:
        def is_run_start(index: Column) -> Column:
            return (index == 0) | ~F.equal_null(
                F.get(pairs, index).value, F.get(pairs, index - 1).value
            )

        def expand_runs(run_starts: Column) -> Column:
            def repeat_first_index(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(run_starts, run_index + 1), F.size(pairs))
                return F.array_repeat(F.get(pairs, start).at, end - start)

            return F.transform(run_starts, repeat_first_index)

        first_indices = F.flatten(
            bind(F.filter(array_indices(pairs), is_run_start), expand_runs)
        )
        return F.sort_array(F.arrays_zip(pairs.at, first_indices.alias("first")))[
            "first"
        ]

    indexed_values = F.transform(
        array, lambda value, index: F.struct(value.alias("value"), index.alias("at"))
    )
    return bind(F.sort_array(indexed_values), compute_first_indices)


def distinct_by(structs: Column, field: str) -> Column:
    """Deduplicate structs by ``field``, keeping the first occurrence and preserving order."""

    def keep_first_occurrences(array: Column) -> Column:
        first_indices = F.array_distinct(first_occurrence_indices(array[field]))
        return F.transform(first_indices, lambda index: F.get(array, index))

    return bind(structs, keep_first_occurrences)
