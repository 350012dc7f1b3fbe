"""Metric definitions: dimensions and measures named once, queried by any subset.

A ``MetricView`` holds a source DataFrame, an optional source filter, named
dimension expressions and named aggregate measures.  ``query`` evaluates the
chosen measures grouped by the chosen dimensions as one ``groupBy().agg()``,
so Spark plans partial and final aggregation as usual.  Distinct-count
measures are recomputed at the grain asked for, never added up from a finer
one.  With no dimensions the result is one total row.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_column(expr) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


@dataclass
class MetricView:
    """Named dimensions and measures over one source."""

    source: DataFrame
    dimensions: dict = field(default_factory=dict)
    measures: dict = field(default_factory=dict)
    source_filter: object = None

    def _base(self) -> DataFrame:
        return self.source if self.source_filter is None else self.source.where(_as_column(self.source_filter))

    def _chosen(self, measures) -> list[str]:
        names = list(measures) if measures is not None else list(self.measures)
        missing = [m for m in names if m not in self.measures]
        if missing:
            raise KeyError(f"unknown measures: {missing}")
        return names

    def _filtered(self, rows: DataFrame, where) -> DataFrame:
        """Rows for which ``where`` holds, in which a dimension's name means the dimension, not a raw column."""
        raw = {d: f"_raw_{d}" for d in self.dimensions if d in self.source.columns}
        named = rows.withColumnsRenamed(raw).withColumnsRenamed({f"_dim_{d}": d for d in self.dimensions})
        kept = named.where(_as_column(where)).withColumnsRenamed({d: f"_dim_{d}" for d in self.dimensions})
        return kept.withColumnsRenamed({v: k for k, v in raw.items()})

    def query(self, by=(), measures=None, where=None) -> DataFrame:
        """Measures (all by default) grouped by the dimension names in ``by``.

        ``where`` is a predicate over dimension names, applied before grouping.
        """
        unknown = [d for d in by if d not in self.dimensions]
        if unknown:
            raise KeyError(f"unknown dimensions: {unknown}")
        aggs = [_as_column(self.measures[m]).alias(m) for m in self._chosen(measures)]
        rows = self._base().select("*", *[_as_column(e).alias(f"_dim_{d}") for d, e in self.dimensions.items()])
        if where is not None:
            rows = self._filtered(rows, where)
        if not by:
            return rows.agg(*aggs)
        return rows.groupBy(*[F.col(f"_dim_{d}").alias(d) for d in by]).agg(*aggs)

    def cube(self, by, measures=None) -> DataFrame:
        """Measures at every combination of the ``by`` dimensions, totals included.

        Each dimension gets an ``all_<name>`` flag that is true where the row
        spans all its values, so a real null group differs from a total.
        Each combination is an aggregation of its own over the source, so no
        task holds the distinct values of several; store a source that is
        costly to compute.
        """
        names = self._chosen(measures)
        levels = [self._level(kept, by, names) for size in range(len(by), -1, -1) for kept in combinations(by, size)]
        out = reduce(lambda all_, level: all_.unionByName(level, allowMissingColumns=True), levels)
        return out.select(*by, *[f"all_{d}" for d in by], *names)

    def _level(self, kept, by, names) -> DataFrame:
        """Measures grouped by the ``kept`` dimensions of ``by``; no rows give no total."""
        dims = [_as_column(self.dimensions[d]).alias(d) for d in kept]
        aggs = [_as_column(self.measures[m]).alias(m) for m in names]
        grouped = self._base().groupBy(*dims or [F.lit(0).alias("_total")]).agg(*aggs)
        return grouped.select(*kept, *[F.lit(d not in kept).alias(f"all_{d}") for d in by], *names)


def totals(views: dict[str, MetricView]) -> DataFrame:
    """Every measure of the named ``views`` in total: one row per view and measure."""
    rows = []
    for name, view in views.items():
        values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in view.measures]
        rows.append(view.query().select(F.lit(name).alias("metric_view"), F.inline(F.array(*values))))
    return reduce(DataFrame.union, rows)


def orders_metric(gold_orders: DataFrame) -> MetricView:
    """Order metrics over the region aggregate."""
    return MetricView(
        gold_orders,
        dimensions={"region": "region"},
        measures={"order_count": "sum(order_count)", "total_revenue": "sum(total_revenue)"},
    )


def payments_metric(gold_payments: DataFrame) -> MetricView:
    """Payment metrics over the payment-method aggregate."""
    return MetricView(
        gold_payments,
        dimensions={"payment_method": "payment_method"},
        measures={"payment_count": "sum(payment_count)", "total_amount": "sum(total_amount)"},
    )


def event_counts_metric(gold_events: DataFrame) -> MetricView:
    """Event volume metric over the event-type aggregate."""
    return MetricView(
        gold_events,
        dimensions={"event_type": "event_type"},
        measures={"event_count": "sum(event_count)"},
    )


def status_current_metric(history: DataFrame) -> MetricView:
    """Distinct orders by current status, over open history versions."""
    return MetricView(
        history,
        source_filter="`__END_AT` IS NULL",
        dimensions={
            "order_id": "order_id",
            "new_status": "new_status",
            "status_effective_time": "event_time",
        },
        measures={"orders": "count(DISTINCT order_id)"},
    )


def status_history_metric(history: DataFrame) -> MetricView:
    """Number of status versions, split by whether the version is current."""
    return MetricView(
        history,
        dimensions={
            "order_id": "order_id",
            "new_status": "new_status",
            "event_time": "event_time",
            "is_current": "`__END_AT` IS NULL",
        },
        measures={"status_versions": "count(1)"},
    )


def events_metric(silver: DataFrame) -> MetricView:
    """General event metrics over the cleaned event table."""
    return MetricView(
        silver,
        dimensions={
            "event_type": "event_type",
            "topic": "topic",
            "region": "region",
            "event_date": "to_date(to_utc_timestamp(event_time, current_timezone()))",
        },
        measures={
            "events": "count(1)",
            "orders": "count(DISTINCT order_id)",
            "revenue": "sum(total_amount)",
            "paid": "sum(payment_amount)",
        },
    )
