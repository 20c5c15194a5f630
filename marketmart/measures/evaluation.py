"""Evaluate measures in a single aggregation over the star schema."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr, first, grouping_id, lit, when

from marketmart.gold.star import DATE_COLUMNS, Star
from marketmart.measures.catalog import MEASURES
from marketmart.measures.model import FACT_ROW, Measure, Test, Aggregate
from marketmart.operators.joins import union_all, append_null_row
from marketmart.operators.ranking import find_top_members
from marketmart.sources.scratch import materialize

Grouping = frozenset[str]

_EMPTY_GROUPING: Grouping = frozenset()
_SLICE_ROW_COUNT = Aggregate(count, None)

# These columns have bounded cardinality, so slices that differ only in them fit in one window partition.
_LOW_CARDINALITY_COLUMNS = frozenset(
    {"is_delivered", "is_late_delivery", "review_score", *DATE_COLUMNS}
)


def evaluate(
    star: Star,
    measures: Sequence[str] | Mapping[str, Measure],
    by: Sequence[str] = (),
    filters: Mapping[str, Test] | None = None,
    subtotals: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Return one row per ``by`` group with fact rows matching ``filters``. A grand total row is kept even if empty.

    ``measures`` lists catalog names or maps names to custom measures. ``filters`` maps fact or dimension
    columns to predicates, such as ``{"review_score": lambda score: score <= 2}``. Filters are keyed by
    column because some measures ignore the filter on one column and keep the others.

    Each entry of ``subtotals`` is a subset of ``by`` to add as a grouping set. The result then starts with
    ``totalled``, a bitmask of the rolled-up columns in which the first ``by`` column is the most significant bit.

    The fact table is scanned once, regardless of the number of measures and subtotals.
    """
    by, filters = list(by), dict(filters or {})
    measures = _resolve(measures)
    groupings = list(dict.fromkeys(frozenset(columns) for columns in (by, *subtotals)))
    if invalid_columns := set().union(*groupings) - set(by):
        raise ValueError(
            f"Subtotals can only use columns of the grouping, not {sorted(invalid_columns)}"
        )

    aggregates = dict.fromkeys(
        [
            _SLICE_ROW_COUNT,
            *(agg for measure in measures.values() for agg in measure.totals),
        ]
    )
    aliases = {agg: f"_total_{index}" for index, agg in enumerate(aggregates)}
    grains = list(
        dict.fromkeys(
            _grain(agg, grouping) for grouping in groupings for agg in aggregates
        )
    )
    group_keys = [*sorted(set().union(*grains) - set(by)), *by]

    slices = _aggregate(star, aliases, group_keys, grains, filters)
    cross_grain_aliases = {
        agg: alias
        for agg, alias in aliases.items()
        if _needs_other_grain(agg, frozenset(by))
    }
    if (
        cross_grain_aliases
        and not subtotals
        and all(_has_low_fanout(agg, by) for agg in cross_grain_aliases)
    ):
        slices = _attach_totals_by_window(slices, cross_grain_aliases, by)
    elif cross_grain_aliases:
        aggregated = materialize(slices.withColumn("_everything", lit(0)))
        slices = union_all(
            _attach_totals_by_join(aggregated, aliases, group_keys, grouping)
            for grouping in groupings
        )
    slices = slices.filter(
        (col(aliases[_SLICE_ROW_COUNT]) > 0)
        | _matches_grain(_EMPTY_GROUPING, group_keys)
    )

    measure_exprs = [
        measure.formula(*(expr(aliases[agg]) for agg in measure.totals)).alias(name)
        for name, measure in measures.items()
    ]
    grouping_id_exprs = (
        [expr(f"int(_grain % {1 << len(by)}) AS totalled")] if subtotals else []
    )
    return slices.select(*grouping_id_exprs, *by, *measure_exprs)


def _resolve(measures: Sequence[str] | Mapping[str, Measure]) -> Mapping[str, Measure]:
    if isinstance(measures, Mapping):
        return measures
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(f"Unknown measures {unknown}; choose from {sorted(MEASURES)}")
    return {name: MEASURES[name] for name in measures}


def _grain(agg: Aggregate, grouping: Grouping) -> Grouping:
    """Return the grain at which ``agg`` must be computed for ``grouping``."""
    return (grouping - agg.ignored) | ({agg.best_of} if agg.best_of else set())


def _needs_other_grain(agg: Aggregate, grouping: Grouping) -> bool:
    """Check whether a slice needs aggregated rows other than its own to resolve ``agg``."""
    return agg.best_of is not None or not grouping.isdisjoint(agg.ignored)


def _has_low_fanout(agg: Aggregate, by: Sequence[str]) -> bool:
    """Check whether only a few slices read ``agg`` from the same aggregated row."""
    return (
        agg.best_of is None and agg.ignored.intersection(by) <= _LOW_CARDINALITY_COLUMNS
    )


def _matches_grain(grain: Grouping, group_keys: Sequence[str]) -> Column:
    """Build a condition that selects the aggregated rows at ``grain`` by their Spark ``grouping_id``."""
    return col("_grain") == sum(
        1 << bit for bit, name in enumerate(reversed(group_keys)) if name not in grain
    )


def _aggregate(
    star: Star,
    aliases: Mapping[Aggregate, str],
    group_keys: Sequence[str],
    grains: Sequence[Grouping],
    filters: Mapping[str, Test],
) -> DataFrame:
    """Compute every aggregate at every grain. Filters common to all are pushed down; the rest apply per aggregate."""
    agg_filters = {
        name: predicate
        for name, predicate in filters.items()
        if any(name in agg.ignored for agg in aliases)
    }
    pushdown_filters = {
        name: predicate(col(name))
        for name, predicate in filters.items()
        if name not in agg_filters
    }
    if date_filters := [
        condition
        for name, condition in pushdown_filters.items()
        if name in DATE_COLUMNS
    ]:
        star = star.during(reduce(and_, date_filters))
    items = star.items(
        *dict.fromkeys(
            [
                *group_keys,
                *filters,
                *(name for agg in aliases for name in agg.columns()),
            ]
        )
    )
    for condition in pushdown_filters.values():
        items = items.filter(condition)
    items = items.withColumn(FACT_ROW, lit(True))
    agg_exprs = [
        agg.expression(agg_filters).alias(alias) for agg, alias in aliases.items()
    ]
    if len(grains) == 1:
        return items.groupBy(*group_keys).agg(lit(0).alias("_grain"), *agg_exprs)
    if _EMPTY_GROUPING in grains:
        items = append_null_row(items)
    grouping_sets = [[name for name in group_keys if name in grain] for grain in grains]
    return items.groupingSets(grouping_sets, *group_keys).agg(
        grouping_id().alias("_grain"), *agg_exprs
    )


def _attach_totals_by_window(
    aggregated: DataFrame, aliases: Mapping[Aggregate, str], by: Sequence[str]
) -> DataFrame:
    """Attach coarser-grain aggregates to the finest-grain slices, using window functions to avoid materialization."""
    grouping, window_exprs = frozenset(by), {}
    for agg, alias in aliases.items():
        grain = grouping - agg.ignored
        value = first(when(_matches_grain(grain, by), col(alias)), ignorenulls=True)
        window_exprs[alias] = value.over(Window.partitionBy(*sorted(grain)))
    return aggregated.withColumns(window_exprs).filter(_matches_grain(grouping, by))


def _attach_totals_by_join(
    aggregated: DataFrame,
    aliases: Mapping[Aggregate, str],
    group_keys: Sequence[str],
    grouping: Grouping,
) -> DataFrame:
    """Join the slices of one grouping to the aggregates they need from other grains."""
    aliases_by_grain = defaultdict(list)
    for agg, alias in aliases.items():
        if _needs_other_grain(agg, grouping):
            aliases_by_grain[grouping - agg.ignored, agg.best_of].append(alias)

    slices = aggregated.filter(_matches_grain(grouping, group_keys))
    for (grain, member), columns in aliases_by_grain.items():
        # The constant column provides a join key for grand totals, which have no grouping columns.
        join_keys = ["_everything", *sorted(grain)]
        if member is None:
            slices = _replace_columns_from_source(
                slices,
                aggregated.filter(_matches_grain(grain, group_keys)),
                join_keys,
                columns,
            )
            continue
        for alias in columns:
            top_members = find_top_members(
                aggregated.filter(_matches_grain(grain | {member}, group_keys)),
                join_keys,
                member,
                alias,
            )
            slices = _replace_columns_from_source(
                slices,
                top_members.withColumnRenamed("leader", alias),
                join_keys,
                [alias],
            )
    return slices


def _replace_columns_from_source(
    slices: DataFrame, source: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with their values from ``source``, using a null-safe left join on ``key``."""
    source = source.selectExpr(*(f"{name} AS _source_{name}" for name in key), *columns)
    join_conditions = [expr(f"{name} <=> _source_{name}") for name in key]
    return (
        slices.drop(*columns)
        .join(source, join_conditions, "left")
        .drop(*(f"_source_{name}" for name in key))
    )
