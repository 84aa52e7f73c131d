"""Rate messages: JSON encoding, decoding with rejects, the board gate and the board.

Messages carry ``{"ccy_couple": string, "rate": number, "change": string}``
as UTF-8 JSON.  Decoding is pure Spark SQL: ``try_parse_json`` gives a
``VARIANT`` whose field types are checked with ``schema_of_variant``, so a
number is never mistaken for a string and malformed input never stops a job.

The board keeps, per pair, the last message that changed the pair's change
text.  Its gate compares each message with the pair's previous decoded
message in ``(timestamp, partition, offset)`` order; that lookup is a
skew-safe ``neighbor`` scan, bucketed by time, so pairs present in every
partition of every snapshot do not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quote_engine.operators.sequence import global_position, neighbor, ordered_context, range_bucket

ORDER = ["timestamp", "partition", "offset"]
DECODED_COLUMNS = ["partition", "offset", "timestamp", "ccy_couple", "rate", "change"]
BOARD_COLUMNS = ["position", "ccy_couple", "rate", "change", "partition", "offset", "timestamp"]
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def encode_messages(changes: DataFrame, *keep: str) -> DataFrame:
    """One message per change-table row: key is the pair, value the JSON object, rate as a double; and columns to keep."""
    body = F.struct(
        F.col("ccy_couple"), F.col("rate").cast("double").alias("rate"), F.col("change")
    )
    return changes.select(
        F.encode("ccy_couple", "UTF-8").alias("key"),
        F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
        *keep,
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL when the message decodes) and the decoded ``ccy_couple``, ``rate``, ``change``.

    Reasons, first match wins: ``empty`` (NULL or zero bytes), ``not_utf8``,
    ``not_json_object`` (not JSON, or not an object), ``no_pair`` (ccy_couple
    absent, null or not a string).
    """
    text = F.col("value").cast("string")
    # The parser stops after the first value. In an array with the text's own digest, anything after that value shows.
    digest = F.sha2("value", 256)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    alone = F.try_variant_get("_pair", "$[1]", "string") == digest
    staged = (
        messages.withColumn("_pair", pair)
        .withColumn("_json", F.when(alone, F.variant_get("_pair", "$[0]", "variant")))
        .withColumn("_kind", F.schema_of_variant("_json"))
    )

    def field_type(name: str) -> Column:
        return F.schema_of_variant(F.variant_get("_json", f"$.{name}", "variant"))

    reason = (
        F.when(F.col("value").isNull() | (F.octet_length("value") == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(F.col("_json").isNull() | ~F.coalesce(F.col("_kind").startswith("OBJECT<"), F.lit(False)), "not_json_object")
        .when(F.coalesce(field_type("ccy_couple"), F.lit("")) != "STRING", F.lit("no_pair"))
    )
    ok = reason.isNull()
    return staged.select(
        *messages.columns,
        reason.alias("reason"),
        F.when(ok, F.variant_get("_json", "$.ccy_couple", "string")).alias("ccy_couple"),
        F.when(ok & F.coalesce(field_type("rate").rlike(_NUMBER), F.lit(False)), F.variant_get("_json", "$.rate", "double")).alias("rate"),
        F.when(ok & (F.coalesce(field_type("change"), F.lit("")) == "STRING"), F.variant_get("_json", "$.change", "string")).alias("change"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed records of the decodable messages, repeats included."""
    return classify_messages(messages).where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, bytes unchanged, with the reason."""
    return classify_messages(messages).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "value", "reason"
    )


def time_bucket(messages: DataFrame) -> Column:
    """Range buckets over message timestamps, sized from one min/max pass over ``messages``.

    Compute it on the raw topic: the bucket expression stays valid for every
    frame derived from it, and the pass reads a single column.
    """
    return range_bucket(messages, F.unix_micros("timestamp"))


def gate_messages(
    decoded: DataFrame, compare: tuple[str, ...] = ("change",), bucket: Column | None = None
) -> DataFrame:
    """Adds ``accepted``: the pair's first message, or one whose ``compare`` columns differ (NULL-safe) from the pair's previous message."""
    bucket = time_bucket(decoded) if bucket is None else bucket
    paired = neighbor(decoded, ["ccy_couple"], ORDER, list(compare), bucket, name="_prev")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    return paired.withColumn("accepted", F.col("_prev").isNull() | ~same).drop("_prev")


def board_tail(decoded: DataFrame, bucket: Column | None = None) -> DataFrame:
    """The messages that can still matter to the board when more arrive, in whatever order.

    Per pair these are the message it shows, the one before that, and all later ones: a late message may come between
    them, but none that is older than all of them changes what is shown.
    """
    bucket = time_bucket(decoded) if bucket is None else bucket
    paired = neighbor(decoded, ["ccy_couple"], ORDER, ["change"], bucket, name="_prev")
    accepted = F.col("_prev").isNull() | ~F.col("change").eqNullSafe(F.col("_prev.change"))
    own, before = F.struct(*ORDER), F.struct(*[F.col(f"_prev.{c}").alias(c) for c in ORDER])
    since = F.when(F.col("_prev").isNull(), own).otherwise(before)
    cuts = paired.where(accepted).groupBy("ccy_couple").agg(F.max(F.struct(own.alias("at"), since.alias("since"))).alias("_cut"))
    return decoded.join(cuts, "ccy_couple").where(own >= F.col("_cut.since")).select(*DECODED_COLUMNS)


def change_gate(decoded: DataFrame, bucket: Column | None = None) -> DataFrame:
    """The messages that change what the board shows."""
    return gate_messages(decoded, bucket=bucket).where("accepted").select(*DECODED_COLUMNS)


def board_from_accepted(accepted: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Each pair's last accepted message, ranked by ``position`` (least recently changed first)."""
    last = accepted.groupBy("ccy_couple").agg(
        F.max(F.struct("timestamp", "partition", "offset", "rate", "change")).alias("m")
    ).select("ccy_couple", "m.*")
    return rank_board(last, bucket)


def rank_board(board: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Adds the board ``position``: 1 for the pair whose shown message is oldest."""
    bucket = time_bucket(board) if bucket is None else bucket
    return global_position(board, ORDER, bucket).select(*BOARD_COLUMNS)


def current_board(decoded: DataFrame, bucket: Column | None = None) -> DataFrame:
    """The live board as a table."""
    bucket = time_bucket(decoded) if bucket is None else bucket
    return board_from_accepted(change_gate(decoded, bucket), bucket)


def board_json(board: DataFrame) -> DataFrame:
    """The board as one JSON array in position order, as an endpoint serves it."""
    item = F.to_json(F.struct("ccy_couple", "rate", "change"), {"ignoreNullFields": "false"})
    items = F.sort_array(F.collect_list(F.struct(F.col("position"), item.alias("j"))))
    return board.agg(
        F.concat(F.lit("["), F.array_join(F.transform(items, lambda x: x["j"]), ","), F.lit("]")).alias("board")
    )


def board_history(decoded: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Each accepted message with the span it stayed on the board and the change it replaced."""
    bucket = time_bucket(decoded) if bucket is None else bucket
    accepted = change_gate(decoded, bucket)
    spans = ordered_context(
        accepted, ["ccy_couple"], ORDER, bucket, previous=["change"], following=[], rank="seq"
    )
    return spans.select(
        "partition",
        "offset",
        "ccy_couple",
        "rate",
        "change",
        F.col("prev.change").alias("previous_change"),
        "seq",
        F.col("timestamp").alias("shown_from"),
        F.col("next.timestamp").alias("shown_to"),
    )


def snapshot_message_stats(decoded: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Per pair on the topic: messages, gate-accepted messages, distinct changes, partitions, first and last seen."""
    gated = gate_messages(decoded, bucket=bucket)
    return gated.groupBy("ccy_couple").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted"),
        F.count_distinct("change").alias("distinct_changes"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def board_table_drift(board: DataFrame, table: DataFrame) -> DataFrame:
    """Pairs whose board entry and stored change-table row disagree, or that are on only one side."""
    b = board.select(
        "ccy_couple", F.col("rate").alias("board_rate"), F.col("change").alias("board_change"), F.lit(True).alias("_b")
    )
    t = table.select(
        "ccy_couple", F.col("rate").alias("table_rate"), F.col("change").alias("table_change"), F.lit(True).alias("_t")
    )
    joined = b.join(t, "ccy_couple", "full_outer")
    same = F.col("board_change").eqNullSafe(F.col("table_change")) & F.coalesce(
        F.col("board_rate") == F.col("table_rate").cast("double"), F.lit(False)
    )
    status = F.when(F.col("_t").isNull(), "board_only").when(F.col("_b").isNull(), "table_only").when(~same, "differs")
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "ccy_couple", "status", "board_rate", "board_change", "table_rate", "table_change"
    )
