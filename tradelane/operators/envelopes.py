"""Feed records to trades: parsing, validation, flattening and re-encoding.

Every function here is a narrow transformation of the record stream (no
shuffle), so it works unchanged on a batch read and on a streaming read, and
scales with the number of input partitions.

Arrival order of trades is ``(timestamp, partition, offset, pos)``: the record's
append time, then its topic partition and offset, then the array position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelane.functions import envelope as E
from tradelane.schemas import TRADE_COLUMNS

ARRIVAL_ORDER = ["timestamp", "partition", "offset", "pos"]
RECORD_ORDER = ["timestamp", "partition", "offset"]


def _once(value: Column) -> Column:
    """``value`` as a column that is evaluated once for each row, however many later filters read it.

    Spark copies a plain expression into every filter above it, once per mention; what an
    explode gives it takes as it is.
    """
    return F.explode_outer(F.array(value))


def parse_records(feed: DataFrame) -> DataFrame:
    """Attach the parsed document, the reject reason and the ``data`` elements.

    Output: topic, partition, offset, timestamp, value, doc (variant),
    reject_reason (null for JSON objects), type, elements (array of variant).
    """
    # An object with a repeated key is valid JSON; the last of equal keys counts.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    record = ["topic", "partition", "offset", "timestamp", "value"]
    sealed = feed.select(*record, E.sealed_document(F.col("value")).alias("sealed"))
    parsed = sealed.select(*record, _once(E.opened_document(F.col("sealed"), F.col("value"))).alias("doc"))
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "value",
        "doc",
        E.record_reject_reason(F.col("value"), F.col("doc")).alias("reject_reason"),
        E.envelope_type(F.col("doc")).alias("type"),
        E.data_elements(F.col("doc")).alias("elements"),
    )


def _objects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull())


def trade_elements(parsed: DataFrame) -> DataFrame:
    """One row per element of every ``data`` array, with its fields and problem (null if accepted).

    Records that are not JSON objects have no ``data`` array and so no rows.
    The outer explode plus a position filter keeps the optimizer from adding
    an inferred filter that would re-parse every record.
    """
    exploded = parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "type",
        F.posexplode_outer("elements").alias("pos", "element"),
    ).where(F.col("pos").isNotNull())
    trades = exploded.select(
        "topic", "partition", "offset", "timestamp", "type", "pos", _once(E.trade_struct(F.col("element"))).alias("trade")
    )
    return trades.withColumn("problem", E.trade_problem(F.col("trade")))


def accepted_trades(parsed: DataFrame) -> DataFrame:
    """Accepted trades with their arrival key.

    Columns: timestamp, topic, partition, offset, pos, type, p, s, t, v.
    """
    elements = trade_elements(parsed).where(F.col("problem").isNull())
    fields = E.trade_fields(F.col("trade"))
    return elements.select(
        "timestamp",
        "topic",
        "partition",
        "offset",
        F.col("pos").cast("int").alias("pos"),
        "type",
        *[fields[name].alias(name) for name in ("p", "s", "t", "v")],
    )


def flatten_trades(feed: DataFrame) -> DataFrame:
    """One row per accepted trade: partition, offset, pos, type, p, s, t, v."""
    return accepted_trades(parse_records(feed)).select(*TRADE_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """One row per record whose value is not a JSON object: partition, offset, reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", F.col("reject_reason").alias("reason")
    )


def rejected_trades(parsed: DataFrame) -> DataFrame:
    """One row per ``data`` element that fails validation: partition, offset, pos, reason."""
    return (
        trade_elements(parsed)
        .where(F.col("problem").isNotNull())
        .select("partition", "offset", F.col("pos").cast("int").alias("pos"), F.col("problem").alias("reason"))
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Every unusable record (pos null) and every rejected trade, with kind and reason."""
    records = rejected_records(parsed).select(
        "partition",
        "offset",
        F.lit(None).cast("int").alias("pos"),
        F.lit("record").alias("kind"),
        "reason",
    )
    trades = rejected_trades(parsed).select(
        "partition", "offset", "pos", F.lit("trade").alias("kind"), "reason"
    )
    return records.unionByName(trades)


def _is_accepted(trade: Column) -> Column:
    return E.trade_problem(trade).isNull()


def accepted_structs(elements):
    """The accepted trades of a ``data`` array, in order, each cast once to its field struct."""
    structs = F.transform(elements, E.trade_struct)
    return F.filter(structs, _is_accepted)


def has_accepted_trade(elements):
    """True when a ``data`` array holds at least one accepted trade (stops at the first).

    The inner array names each element's fields, so that they are taken out once.
    """
    return F.coalesce(
        F.exists(elements, lambda element: F.exists(F.array(E.trade_struct(element)), _is_accepted)), F.lit(False)
    )


def checked_feed(parsed: DataFrame) -> DataFrame:
    """Every trade element and every unusable record as one compact row, before routing.

    Columns: topic, partition, offset, pos (null for records), kind ('trade' or
    'record'), reason (null for accepted trades), timestamp, type, p, s, t, v.
    Caching this instead of the parsed records lets one parse feed both the
    accepted trades and the quarantine without keeping raw values around.
    """
    elements = trade_elements(parsed)
    fields = E.trade_fields(F.col("trade"))
    trades = elements.select(
        "topic",
        "partition",
        "offset",
        F.col("pos").cast("int").alias("pos"),
        F.lit("trade").alias("kind"),
        F.col("problem").alias("reason"),
        "timestamp",
        "type",
        *[F.when(F.col("problem").isNull(), fields[name]).alias(name) for name in ("p", "s", "t", "v")],
    )
    records = parsed.where(F.col("reject_reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        F.lit(None).cast("int").alias("pos"),
        F.lit("record").alias("kind"),
        F.col("reject_reason").alias("reason"),
        "timestamp",
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("double").alias("p"),
        F.lit(None).cast("string").alias("s"),
        F.lit(None).cast("long").alias("t"),
        F.lit(None).cast("double").alias("v"),
    )
    return trades.unionByName(records)


def accepted_from_checked(checked: DataFrame) -> DataFrame:
    """The accepted trades of ``checked_feed``, with their arrival key."""
    ok = checked.where((F.col("kind") == "trade") & F.col("reason").isNull())
    return ok.select("timestamp", "partition", "offset", "pos", "type", "p", "s", "t", "v")


def quarantine_from_checked(checked: DataFrame) -> DataFrame:
    """The quarantine rows of ``checked_feed``: partition, offset, pos, kind, reason."""
    return checked.where(F.col("reason").isNotNull()).select("partition", "offset", "pos", "kind", "reason")


def envelope_counts(parsed: DataFrame) -> DataFrame:
    """Per JSON-object record: the elements it carries and how many are accepted.

    A missing, null or non-array ``data`` carries no elements and is not an error.
    """
    objects = _objects(parsed)
    n_elements = F.coalesce(F.size("elements"), F.lit(0))
    n_accepted = F.coalesce(F.size(accepted_structs(F.col("elements"))), F.lit(0))
    return objects.select(
        "partition",
        "offset",
        n_elements.cast("int").alias("n_elements"),
        n_accepted.cast("int").alias("n_accepted"),
        (n_accepted > 0).alias("has_trades"),
    )


def encode_envelopes(parsed: DataFrame) -> DataFrame:
    """Each record's accepted trades serialised back into one JSON envelope.

    One row per record with at least one accepted trade: partition, offset,
    value (JSON text with ``data`` = [{p, s, t, v}, ...] in array order and ``type``).
    Trades are validated in the code-generated explode and regrouped per
    record; a group is one envelope, so no group is large.
    """
    trades = accepted_trades(parsed)
    grouped = trades.groupBy("partition", "offset").agg(
        F.first("type").alias("type"),
        F.sort_array(F.collect_list(F.struct("pos", "p", "s", "t", "v"))).alias("items"),
    )
    data = F.transform("items", lambda item: F.struct(*[item[name].alias(name) for name in ("p", "s", "t", "v")]))
    return grouped.select(
        "partition",
        "offset",
        F.to_json(F.struct(data.alias("data"), "type"), {"ignoreNullFields": "false"}).alias("value"),
    )


def counted_envelopes(parsed: DataFrame) -> DataFrame:
    """Records that ingest counts toward its flush and run sizes (see ``is_counted_envelope``)."""
    is_object = F.col("reject_reason").isNull()
    return parsed.where(E.is_counted_envelope(F.col("doc"), is_object))
