"""Building blocks for measures: aggregates over fact rows, and a formula that combines them.

A measure is evaluated per *slice*: one group of a report, under the report's filters. By default an aggregate
covers exactly the slice's rows. Three methods modify this filter context:

- ``keep_filter`` adds a further predicate.
- ``remove_filter`` ignores one column, both as a grouping key and as a filter.
- ``replace_filter`` does both, so the predicate overrides the slice's filter on that column.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, nullifzero, when

from marketmart.functions.numbers import safe_divide

Test = Callable[[Column], Column]

# Non-null marker column added to every fact row during evaluation, so that row counts work like column counts.
FACT_ROW = "_fact_row"


@dataclass(frozen=True)
class Aggregate:
    """An aggregate over a column, or over whole rows if ``column`` is None.

    If ``best_of`` is set, the aggregate is computed per value of that column and the top-ranked one is selected.
    """

    aggregate: Callable[[Column], Column]
    column: str | None
    conditions: tuple[tuple[str, Test], ...] = ()
    ignored: frozenset[str] = frozenset()
    best_of: str | None = None

    def columns(self) -> list[str]:
        """Return the star schema columns that this aggregate reads."""
        return [
            name
            for name in (
                self.column,
                self.best_of,
                *(name for name, _ in self.conditions),
            )
            if name
        ]

    def expression(self, filters: Mapping[str, Test]) -> Column:
        """Build the aggregate expression, applying its own conditions and any ``filters`` it doesn't ignore."""
        value = col(self.column or FACT_ROW)
        active_filters = [
            (name, predicate)
            for name, predicate in filters.items()
            if name not in self.ignored
        ]
        for name, predicate in (*self.conditions, *active_filters):
            value = when(predicate(col(name)), value)
        return self.aggregate(value)


@dataclass(frozen=True)
class Measure:
    """A value computed by ``formula``, which takes one column per aggregate in ``totals``."""

    totals: tuple[Aggregate, ...]
    formula: Callable[..., Column] = lambda value: value

    def keep_filter(self, column: str, predicate: Test) -> "Measure":
        """Return a copy restricted to the slice's rows whose ``column`` satisfies ``predicate``."""
        return self._change_totals(
            lambda agg: (
                agg
                if column in agg.ignored
                else replace(agg, conditions=(*agg.conditions, (column, predicate)))
            )
        )

    def remove_filter(self, column: str) -> "Measure":
        """Return a copy that ignores the report's grouping and filtering on ``column``."""
        return self._change_totals(
            lambda agg: replace(agg, ignored=agg.ignored | {column})
        )

    def replace_filter(self, column: str, predicate: Test) -> "Measure":
        """Return a copy that overrides the slice's filter on ``column`` with ``predicate``."""
        return self.keep_filter(column, predicate).remove_filter(column)

    def _change_totals(self, transform: Callable[[Aggregate], Aggregate]) -> "Measure":
        return replace(self, totals=tuple(transform(agg) for agg in self.totals))


def combine_measures(formula: Callable[..., Column], *measures: Measure) -> Measure:
    """Derive a measure by applying ``formula`` to the values of ``measures``."""

    def apply_formula(*agg_columns: Column) -> Column:
        remaining = iter(agg_columns)
        return formula(
            *[
                measure.formula(*[next(remaining) for _ in measure.totals])
                for measure in measures
            ]
        )

    return Measure(
        tuple(agg for measure in measures for agg in measure.totals), apply_formula
    )


def sum_of(column: str) -> Measure:
    """Define the sum of a column; null if it has no non-null values."""
    return Measure((Aggregate(F.sum, column),))


def count_of(column: str | None = None) -> Measure:
    """Define a count of rows, or of non-null values in ``column``. Zero becomes null, leaving the report cell empty."""
    return Measure((Aggregate(count, column),), nullifzero)


def distinct_count_of(column: str) -> Measure:
    """Define the exact distinct count of a column; null if it has no non-null values."""
    return Measure((Aggregate(count_distinct, column),), nullifzero)


def ratio(numerator: Measure, denominator: Measure) -> Measure:
    """Define the ratio of two measures; null if either is null or the denominator is zero."""
    return combine_measures(safe_divide, numerator, denominator)


def mean_of(column: str) -> Measure:
    """Define the per-item mean of a column, computed from its exact sum."""
    return ratio(sum_of(column), count_of(column))


def top_member_of(member: str, column: str) -> Measure:
    """Define the ``member`` value with the highest sum of ``column``, ignoring the slice's filter on ``member``.

    Evaluates to a struct of ``member`` (null on a tie) and ``total`` (summed across tied members).
    """
    return Measure(
        (Aggregate(F.sum, column, ignored=frozenset({member}), best_of=member),)
    )
