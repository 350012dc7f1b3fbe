"""Status history as a slowly changing dimension of type 2.

Every status update of an order opens a version; a version ends where the
order's next update (by sequence: event time, then offset) begins, and the
latest one stays open (``__END_AT`` null).  Bounds are sequence structs, so
two updates at the same instant keep separate, half-open ranges.

Building the history needs each update's successor within its order.  A
window per order would put every update of a hot order into one task, so
``build_history`` sorts all updates by order and sequence over the whole
cluster: a task holds one range of that sort, whatever orders lie in it, and
finds successors there.  Its last update takes the first one of the next
range, from a table with one row per range.

``changed_versions`` gives what a batch of updates adds to or changes in a
stored history, each version with what it was before: late updates reopen and
close exactly the versions they affect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import sequence
from tidemark.functions.schemas import HISTORY_COLUMNS, ORDER_UPDATED, SEQUENCE_TYPE
from tidemark.sources.tables import materialize

UPDATE_COLUMNS = ("order_id", "new_status", "event_time", "topic", "partition", "offset")


def status_update_stream(silver: DataFrame) -> DataFrame:
    """The narrow stream of ``order.updated`` events with their sequence ``_seq``.

    Null order ids and repeats stay in; other types, case variants
    included, do not.  Works on batch and streaming input alike.
    """
    return silver.where(F.col("event_type") == F.lit(ORDER_UPDATED)).select(
        *UPDATE_COLUMNS, sequence().alias("_seq")
    )


def history_input(updates: DataFrame, key: str = "order_id") -> DataFrame:
    """Updates that can enter the history: non-null key and sequence."""
    return updates.where(F.col(key).isNotNull() & F.col("event_time").isNotNull() & F.col("offset").isNotNull())


def build_history(updates: DataFrame, key: str = "order_id", ranges: int | None = None) -> DataFrame:
    """Whole history from update rows (batch): the SCD2 rebuild.

    ``updates`` needs ``key``, ``new_status``, ``event_time``, ``topic``,
    ``partition`` and ``offset``; rows with a null key or sequence are left
    out.  The sorted updates are written to the shared work folder, each with
    the range it lies in (``ranges`` of them, by default as many as there are
    shuffle partitions), so the input is read once.
    """
    order = [key, "event_time", "offset"]
    rows = history_input(updates, key).select(key, *[c for c in UPDATE_COLUMNS if c != "order_id"])
    rows = rows.repartitionByRange(ranges, *order) if ranges else rows.repartitionByRange(*order)
    rows = materialize(rows.withColumn("_range", F.spark_partition_id()), "sorted-updates")
    place = F.struct(F.col(key).alias("key"), sequence().alias("seq"))
    first = rows.groupBy("_range").agg(F.min(place).alias("_first"))
    borders = first.select("_range", F.lead("_first").over(Window.orderBy("_range")).alias("_border"))
    following = F.lead(place).over(Window.partitionBy("_range").orderBy(*order, "partition", "topic", "new_status"))
    # Equal sequences lie in one range; the last of them, of the highest partition, is the version.
    kept = rows.withColumn("_next", following).where(~F.col("_next").eqNullSafe(place))
    # One row per range: the table has as many rows as the sort had tasks.
    joined = kept.join(F.broadcast(borders), "_range")
    after = F.coalesce("_next", "_border")
    return joined.select(
        key,
        "new_status",
        "event_time",
        "topic",
        "partition",
        "offset",
        sequence().alias("__START_AT"),
        F.when(after["key"] == F.col(key), after["seq"]).alias("__END_AT"),
    )


def _looked_at(key: str, one_in: int) -> Column:
    """Order, microseconds and offset of the one sequence in ``one_in`` that its hash chooses; null for others."""
    chosen = F.pmod(F.xxhash64(key, "event_time", "offset"), F.lit(one_in)) == 0
    return F.when(chosen, F.struct(key, F.unix_micros("event_time").alias("at"), "offset"))


def batch_summary(updates: DataFrame, near: Column, key: str = "order_id", one_in: int = 25_000) -> tuple[int, dict, set]:
    """What a fold needs to know of a batch beforehand, in one pass over it.

    Returns how many updates are left out of the history, how many others there are by
    ``near``, and the sequences that ``hot_order_cuts`` looks at.
    """
    enters = F.col(key).isNotNull() & F.col("event_time").isNotNull() & F.col("offset").isNotNull()
    found = updates.groupBy(near.alias("near")).agg(
        F.count_if(~enters).alias("left_out"),
        F.count_if(enters).alias("entered"),
        F.collect_list(F.when(enters, _looked_at(key, one_in))).alias("places"),
    ).collect()
    by_near = {row["near"]: row["entered"] for row in found if row["entered"]}
    return sum(row["left_out"] for row in found), by_near, {tuple(place) for row in found for place in row["places"]}


def hot_order_cuts(
    rows: list[DataFrame], key: str = "order_id", one_in: int = 25_000, per_chunk: int = 20, seen: set | None = None
) -> tuple[dict, int]:
    """Where to cut the updates of orders that have very many, so that several tasks share them.

    One sequence in ``one_in``, chosen by its hash, is looked at; every ``per_chunk``-th of an
    order is a cut, so a chunk has about half a million updates.  Each cut is the sequence of a row
    in ``rows``, or one of those ``seen`` in other rows before.  Returns the cuts by order, as microseconds and
    offset, and how many sequences were looked at.
    """
    seen = set(seen or ())
    for some in rows:
        places = some.select(_looked_at(key, one_in).alias("place")).where("place is not null")
        seen.update(tuple(r["place"]) for r in places.collect())
    by_order: dict = {}
    for order, *place in sorted(seen):
        by_order.setdefault(order, []).append(tuple(place))
    return {order: places[per_chunk::per_chunk] for order, places in by_order.items() if len(places) > per_chunk}, len(seen)


def _with_chunk(rows: DataFrame, key: str, cuts: dict, pieces: int) -> DataFrame:
    """``rows`` with the chunk of their order they are in, and the sequence that the next chunk starts with."""
    any_chunk = F.pmod(F.hash(key), F.lit(pieces))
    if not cuts:
        return rows.withColumns({"_chunk": any_chunk, "_border": F.lit(None).cast("struct<event_time: timestamp, offset: bigint>")})
    table = rows.sparkSession.createDataFrame(list(cuts.items()), "_hot string, _cuts array<struct<at: bigint, offset: bigint>>")
    joined = rows.join(F.broadcast(table), rows[key] == table["_hot"], "left")
    place = F.struct(F.unix_micros("event_time").alias("at"), F.col("offset"))
    passed = joined.withColumn("_passed", F.size(F.filter("_cuts", lambda cut: cut <= place)))
    border = F.get("_cuts", F.col("_passed"))
    return passed.withColumns(
        {
            "_chunk": F.when(F.col("_hot").isNull(), any_chunk).otherwise(F.col("_passed")),
            "_border": F.when(border.isNotNull(), F.struct(F.timestamp_micros(border["at"]).alias("event_time"), border["offset"].alias("offset"))),
        }
    ).drop("_hot", "_cuts", "_passed")


def changed_versions(
    history: DataFrame | None, batch: DataFrame, key: str = "order_id", near: Column | None = None, cuts: dict | None = None, pieces: int = 1
) -> DataFrame:
    """The versions that a batch of updates adds to or changes in ``history``.

    A version is named by order and start; these rows take the place of
    those of the same name, whose other columns are in ``was`` (null for a new
    version).  ``history`` needs the versions of the batch's orders only, and all of them; a batch that comes
    again changes nothing.

    Stored versions and updates are sorted together once.  Orders with equal ``near``
    come out of one task, or of ``pieces``; ``cuts`` (see ``hot_order_cuts``) divide orders with very many updates.
    """
    new = history_input(batch, key).select(*UPDATE_COLUMNS, F.lit(None).cast(SEQUENCE_TYPE).alias("_end"), F.lit(False).alias("_stored"))
    rows = new
    if history is not None:
        rows = history.select(*UPDATE_COLUMNS, F.col("__END_AT").alias("_end"), F.lit(True).alias("_stored")).unionByName(new)
    rows = _with_chunk(rows.withColumn("part", F.lit(0) if near is None else near), key, cuts or {}, pieces).repartition("part", "_chunk")
    within = Window.partitionBy("part", "_chunk", key).orderBy("event_time", "offset", "partition", "topic", "new_status", "_stored")
    rest = [c for c in HISTORY_COLUMNS if c not in (key, "__START_AT")]
    stored = F.when(F.col("_stored"), F.struct(*[c for c in rest if c != "__END_AT"], F.col("_end").alias("__END_AT")))
    # Without a history nothing was before, and only successors are looked for.
    before = stored if history is None else F.last(stored, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.select("*", F.lead(sequence()).over(within).alias("_next"), before.alias("_before"))
    # Of equal sequences the last, of the highest partition, is the version.
    kept = rows.where(~F.col("_next").eqNullSafe(sequence()))
    same_start = (F.col("_before.event_time") == F.col("event_time")) & (F.col("_before.offset") == F.col("offset"))
    versions = kept.select(
        *UPDATE_COLUMNS,
        sequence().alias("__START_AT"),
        F.coalesce("_next", "_border").alias("__END_AT"),
        F.when(same_start, F.col("_before")).alias("was"),
        "part",
    )
    return versions.where(~F.struct(*rest).eqNullSafe(F.col("was")))


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions only: each order's current status."""
    return history.where(F.col("__END_AT").isNull())


def current_order_status(history: DataFrame) -> DataFrame:
    """One row per updated order: its open version."""
    return current_versions(history).select(
        "order_id",
        "new_status",
        F.col("event_time").alias("status_effective_time"),
        "partition",
        "offset",
    )


def latest_status(updates: DataFrame, key: str = "order_id") -> DataFrame:
    """Current status per order straight from its updates, with no history built: the one latest in sequence."""
    latest = F.max(F.struct("event_time", "offset", "partition", "topic", "new_status")).alias("_u")
    return history_input(updates, key).groupBy(key).agg(latest).select(
        key, "_u.new_status", F.col("_u.event_time").alias("status_effective_time"), "_u.partition", "_u.offset"
    )


def status_as_of(history: DataFrame, as_of) -> DataFrame:
    """Each order's status at instant ``as_of``: its latest version started by then.

    Versions are chosen by ``__START_AT`` among those with event time at or
    before ``as_of``; later versions are ignored even if they arrived earlier.
    The pick is an aggregate (``max_by``), so a hot order combines map-side.
    """
    started = history.where(F.col("event_time") <= F.lit(as_of).cast("timestamp"))
    latest = started.groupBy("order_id").agg(
        F.max_by(F.struct("new_status", "event_time"), "__START_AT").alias("_v")
    )
    return latest.select("order_id", F.col("_v.new_status").alias("new_status"), F.col("_v.event_time").alias("status_since"))


def change_feed(old: DataFrame, new: DataFrame, keys=("order_id", "__START_AT")) -> DataFrame:
    """Row-level changes from ``old`` to ``new``: inserts, deletes, updates.

    A full outer join on the row key; rows whose other columns match
    (null equal to null) give nothing, changed rows give a pre- and a
    post-image.
    """
    keys = list(keys)
    others = [c for c in new.columns if c not in keys]
    o = old.select(*keys, F.struct(*others).alias("_old"))
    n = new.select(*keys, F.struct(*others).alias("_new"))
    return changed_images(o.join(n, keys, "full_outer"), keys, new.columns)


def changed_images(compared: DataFrame, keys, columns) -> DataFrame:
    """The change feed of rows that hold, per key, the other columns before and after (``_old``, ``_new``)."""
    kind = (
        F.when(F.col("_old").isNull(), F.array(F.lit("insert")))
        .when(F.col("_new").isNull(), F.array(F.lit("delete")))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.array(F.lit("update_preimage"), F.lit("update_postimage")))
    )
    changed = compared.where(kind.isNotNull()).select(*keys, "_old", "_new", F.explode(kind).alias("change_type"))
    image = F.when(F.col("change_type").isin("delete", "update_preimage"), F.col("_old")).otherwise(F.col("_new"))
    out = changed.select("change_type", *keys, image.alias("_img"))
    return out.select("change_type", *[F.col(c) if c in keys else F.col(f"_img.{c}").alias(c) for c in columns])
