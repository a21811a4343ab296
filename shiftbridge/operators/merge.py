"""Last-write-wins and keyed upserts.

``latest_per_key`` keeps, per key, the last line in delivery order. It is
a grouped ``max_by`` rather than a ranked window, so every map task
combines its own rows first: a hot key (a shared pool account booking a
tenth of all lines) reaches the shuffle as one row per task, not as one
giant group in one task.

``upsert`` merges a batch (unique per key) into a stored table: a left
join of the stored rows against the batch, plus the batch keys that
matched nothing. A stored row that matches takes the batch's
payload, NULLs included, and ``last_update_date = batch_ts``; an
unmatched batch key is inserted with both audit columns ``batch_ts``;
every other stored row (NULL keys and repeated keys included) passes
through unchanged. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, KEEP = "insert", "update", "keep"


def last_lines(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, ``delivery_no`` of its last line and ``lines``, its number of
    lines. Both are plain numbers, so each task adds up its own lines in a hash
    table, without sorting them."""
    return rows.groupBy(*keys).agg(F.max("delivery_no").alias("delivery_no"), F.count(F.lit(1)).alias("lines"))


def latest_per_key(rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the payload of the key's last row in delivery order
    (``delivery_no``), with the winner's ``file_name``/``line_no`` and ``lines``,
    the key's row count."""
    carried = list(dict.fromkeys(payload + ["file_name", "line_no"]))
    winner = F.max_by(F.struct(*carried), "delivery_no").alias("_w")
    agg = rows.groupBy(*keys).agg(winner, F.count(F.lit(1)).alias("lines"))
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in carried], "lines")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    payload: list[str],
    batch_ts: Column | None = None,
    created: str | None = None,
    updated: str | None = None,
    one_join: bool = False,
) -> DataFrame:
    """Merge ``batch`` into ``target``; returns the new table plus an
    ``_action`` column (insert, update or keep) for change reporting.

    ``batch`` must hold at most one row per key (see ``latest_per_key``).
    Stored rows with a NULL key part never match. The audit time is
    ``batch_ts``, or per key the batch columns ``created`` (used for
    inserts) and ``updated`` (used for inserts and matches).

    Stored rows take a left join against the batch, which adaptive
    execution broadcasts when the batch is small: the stored table is then
    read and rewritten without any shuffle, however large it is. Inserted
    keys are the batch minus the stored keys it matched, found from the
    key columns of the stored table alone. A large batch falls back to a
    sort-merge join, with skewed partitions split.

    With ``one_join``, both meet in one full join instead, which shuffles each
    once and finds the inserted keys as well: right for two sides of similar size.
    """
    stamps = []
    if updated:
        stamps = [F.col(created or updated).alias("_new_created"), F.col(updated).alias("_new_updated")]
    b = batch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in payload], *stamps).withColumn(
        "_batch", F.lit(True)
    )
    new_created = F.col("_new_created") if updated else batch_ts
    new_updated = F.col("_new_updated") if updated else batch_ts

    matched = F.col("_batch").isNotNull()
    stored = target.select(*keys, *payload, "creation_date", "last_update_date")
    if one_join:
        known = F.col("_stored").isNotNull()
        return stored.withColumn("_stored", F.lit(True)).join(b.hint("merge"), keys, "full_outer").select(
            *keys,
            *[F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in payload],
            F.when(known, F.col("creation_date")).otherwise(new_created).alias("creation_date"),
            F.when(matched, new_updated).otherwise(F.col("last_update_date")).alias("last_update_date"),
            F.when(~known, F.lit(INSERT)).when(matched, F.lit(UPDATE)).otherwise(F.lit(KEEP)).alias("_action"),
        )
    stored = stored.join(b, keys, "left")
    kept_or_updated = stored.select(
        *keys,
        *[F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in payload],
        F.col("creation_date"),
        F.when(matched, new_updated).otherwise(F.col("last_update_date")).alias("last_update_date"),
        F.when(matched, F.lit(UPDATE)).otherwise(F.lit(KEEP)).alias("_action"),
    )

    hit_keys = target.select(*keys).join(batch.select(*keys), keys, "left_semi").distinct()
    inserted = b.join(hit_keys, keys, "left_anti").select(
        *keys,
        *[F.col(f"_new_{c}").alias(c) for c in payload],
        new_created.alias("creation_date"),
        new_updated.alias("last_update_date"),
        F.lit(INSERT).alias("_action"),
    )
    return kept_or_updated.unionByName(inserted)


def new_table(merged: DataFrame) -> DataFrame:
    """The merged table without the change marker."""
    return merged.drop("_action")


def batch_change_log(target: DataFrame, batch: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """The change log of merging ``batch`` into ``target`` without the
    merged table: batch keys, marked ``update`` when the stored table has
    the key. Reads only the key columns of the stored table."""
    hit = (
        target.select(*keys)
        .join(batch.select(*keys), keys, "left_semi")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    log = batch.select(*keys).join(hit, keys, "left")
    date = F.col("attendance_date") if "attendance_date" in keys else F.lit(None).cast("date")
    return log.select(
        F.lit(table_name).alias("table_name"),
        F.col("employee_id"),
        date.alias("attendance_date"),
        F.when(F.col("_hit"), F.lit(UPDATE)).otherwise(F.lit(INSERT)).alias("action"),
    )


def change_counts(merged: DataFrame, table_name: str) -> DataFrame:
    """Rows inserted, stored rows updated and untouched, and rows after."""
    a = F.col("_action")
    return merged.agg(
        F.count_if(a == INSERT).alias("inserted"),
        F.count_if(a == UPDATE).alias("updated"),
        F.count_if(a == KEEP).alias("untouched"),
        F.count(F.lit(1)).alias("rows_after"),
    ).select(F.lit(table_name).alias("table_name"), "*")
