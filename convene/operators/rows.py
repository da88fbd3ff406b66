"""Generic row operations on table versions: insert, update, upsert, delete, lookups, ordering.

Parquet tables are not updated in place; each operation returns the new
version of the table (and, where requests can be refused, the refused rows
with a reason). Requests carry a ``seq`` column for their arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convene.functions import folded, global_position, null_safe_bool, ordered_position
from convene.schema import PRIMARY_KEY


def append_rows(target: DataFrame, rows: DataFrame, key: str, order_by: str = "seq",
                defaults: dict[str, Column] | None = None) -> DataFrame:
    """Insert ``rows`` into ``target`` with fresh ids in ``order_by`` order and column defaults.

    New ids follow the highest stored id; missing columns take ``defaults``
    (or null). Positions are range-partitioned, so no task numbers all rows.
    """
    defaults = defaults or {}
    top = target.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()
    numbered = global_position(rows, [F.col(order_by).asc()], out="_n")
    cols = []
    for field in target.schema.fields:
        if field.name == key:
            cols.append((top + F.col("_n")).cast(field.dataType).alias(key))
        elif field.name in rows.columns:
            value = F.col(field.name)
            if field.name in defaults:
                value = F.coalesce(value, defaults[field.name])
            cols.append(value.cast(field.dataType).alias(field.name))
        else:
            cols.append(defaults.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name))
    return target.unionByName(numbered.select(*cols))


def lookup(df: DataFrame, keys: DataFrame | Iterable, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys`` (a DataFrame with that column, or a short list)."""
    if isinstance(keys, DataFrame):
        return df.join(keys.select(key).distinct(), key, "left_semi")
    return df.where(F.col(key).isin(list(keys)))


def with_status(df: DataFrame, col: str, values: list[str], negate: bool = False) -> DataFrame:
    """Rows whose status (case and surrounding space ignored) is among ``values``, or not."""
    hit = null_safe_bool(folded(col).isin([v.lower() for v in values]))
    return df.where(~hit if negate else hit)


def owned_by(owners: DataFrame, kind: str, users: DataFrame, records: DataFrame, record_key: str) -> DataFrame:
    """Records of ``kind`` owned by one of ``users`` (UserID), via an ownership table.

    ``owners`` is :func:`convene.operators.catalog.record_owners` output.
    """
    mine = owners.where(F.col("Kind") == kind).join(users.select("UserID").distinct(), "UserID", "left_semi") \
        .select(F.col("RecordID").alias(record_key)).distinct()
    return records.join(mine, record_key, "left_semi")


def by_priority(df: DataFrame, col: str, order: list[str], key: str | None = None) -> DataFrame:
    """Sort by a workflow order: the listed values first, in order, the rest after; ties by ``key``, the first column unless named."""
    rank = F.coalesce(F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col)), F.lit(len(order) + 1))
    return df.orderBy(F.when(rank == 0, len(order) + 1).otherwise(rank), key or df.columns[0])


def by_domain(df: DataFrame, col: str, domain: list[str]) -> DataFrame:
    """Sort an enumerated column by its declared position (unknown values last)."""
    return by_priority(df, col, domain)


def affected_venues(bookings: DataFrame, round_ids: DataFrame) -> DataFrame:
    """Distinct venues used by the given rounds (RoundID)."""
    r = round_ids.select(F.col("RoundID").alias("Event_RoundID")).distinct()
    return bookings.join(r, "Event_RoundID", "left_semi").select("VenueID").distinct()


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows; keys with a null part never collide."""
    present = None
    for k in keys:
        c = F.col(k).isNotNull()
        present = c if present is None else present & c
    return df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("Occurrences")) \
        .where(F.col("Occurrences") > 1)


def remap_keys(child: DataFrame, col: str, mapping: DataFrame) -> DataFrame:
    """Carry changed keys to a child table: ``mapping`` has (OldID, NewID)."""
    m = mapping.select(F.col("OldID").alias("_old"), F.col("NewID").alias("_new"))
    return child.join(m, F.col(col) == F.col("_old"), "left").select(
        *[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == col else F.col(c) for c in child.columns]
    )


def update_rows(target: DataFrame, changes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite columns by key; the last change per key (by ``seq``) wins; unknown keys are refused.

    Only columns present in ``changes`` (other than ``seq``) are overwritten,
    and a null in a change leaves the stored value.
    """
    cols = [c for c in changes.columns if c not in (key, "seq")]
    last = changes.groupBy(key).agg(F.max(F.struct("seq", *cols)).alias("_c")).select(
        key, *[F.col(f"_c.{c}").alias(f"_new_{c}") for c in cols])
    known = target.select(key).distinct()
    refused = changes.join(known, key, "left_anti").withColumn("Reason", F.lit("unknown_key"))
    j = target.join(last, key, "left")
    out = j.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
                     for c in target.columns])
    return out, refused


#: Requests of one record that are followed in one go.
FOLLOWED = 256


def follow_moves(requests: DataFrame, stored: DataFrame, key: str, rules: list[tuple[str, str]]) -> DataFrame:
    """Which status moves are allowed, each record's in order of ``seq``: the ``requests`` (seq, key, To) with ``Allowed``.

    ``stored`` has (key, From). A refused move changes nothing, and the next one
    starts from the status before it. Statuses compare ignoring case and space.
    A record's requests are cut into stretches. For each stretch and each
    status it may start from, the status it ends in is found first; following
    these from stretch to stretch gives every stretch its true start. So the
    stretches of a record with very many requests are decided in parallel.
    """
    states = sorted({x.lower() for rule in rules for x in rule})
    moves = F.array(*[F.lit(f"{a.lower()}>{b.lower()}") for a, b in rules])

    def after(state: Column, to: Column) -> Column:
        allowed = F.coalesce(F.array_contains(moves, F.concat(state, F.lit(">"), to)), F.lit(False))
        return F.when(allowed, to).otherwise(state)

    placed = ordered_position(requests.select("seq", key, "To"), [key], "seq", out="_n") \
        .withColumn("_part", F.floor((F.col("_n") - 1) / FOLLOWED))
    parts = placed.groupBy(key, "_part").agg(F.array_sort(F.collect_list(F.struct("seq", "To", folded("To").alias("_to")))).alias("_asked"))
    ends = F.create_map(*[x for s in states for x in (F.lit(s), F.aggregate("_asked", F.lit(s), lambda at, r: after(at, r["_to"])))])
    old = stored.groupBy(key).agg(folded(F.min("From")).alias("_from"))
    route = parts.select(key, "_part", ends.alias("_ends")).groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_part", F.map_entries("_ends").alias("_ends")))).alias("_parts")) \
        .join(old, key, "left")

    def step(done: Column, part: Column) -> Column:
        at = F.element_at(done, -1)
        return F.array_append(done, F.coalesce(F.try_element_at(F.map_from_entries(part["_ends"]), F.coalesce(at, F.lit(""))), at))

    starts = route.select(key, F.posexplode(F.aggregate("_parts", F.array("_from"), step)).alias("_part", "_start"))

    def mark(done: Column, r: Column) -> Column:
        new = after(done["at"], r["_to"])
        allowed = F.coalesce(F.array_contains(moves, F.concat(done["at"], F.lit(">"), r["_to"])), F.lit(False))
        return F.struct(new.alias("at"), F.array_append(done["allowed"], allowed).alias("allowed"))

    begin = F.struct(F.col("_start").alias("at"), F.array().cast("array<boolean>").alias("allowed"))
    marked = parts.join(starts, [key, "_part"], "left").select(
        key, F.explode(F.arrays_zip("_asked", F.aggregate("_asked", begin, mark, lambda x: x["allowed"]).alias("allowed"))).alias("_r"))
    return marked.select("_r._asked.seq", key, "_r._asked.To", F.col("_r.allowed").alias("Allowed"))


def transition(target: DataFrame, requests: DataFrame, key: str, col: str,
               rules: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Change ``col`` only along allowed (from, to) moves, each key's requests in order of ``seq``.

    ``requests`` has (seq, key, To). Returns the new table and the refused
    requests with a reason; see :func:`follow_moves`.
    """
    followed = follow_moves(requests, target.select(key, F.col(col).alias("From")), key, rules)
    last = followed.where("Allowed").groupBy(key).agg(F.max(F.struct("seq", "To")).alias("_done"))
    out = target.join(last, key, "left").select(
        *[F.coalesce(F.col("_done.To"), F.col(c)).alias(c) if c == col else F.col(c) for c in target.columns])
    return out, followed.where("not Allowed").select(key, "seq", "To", F.lit("not_allowed").alias("Reason"))


def upsert(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Insert or overwrite by key; among several rows for one key the last by ``seq`` wins."""
    cols = target.columns
    last = rows.groupBy(key).agg(F.max(F.struct("seq", *[c for c in cols if c != key])).alias("_r")) \
        .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols if c != key])
    kept = target.join(last.select(key), key, "left_anti")
    return kept.unionByName(last.select(*cols))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Insert rows whose key is not stored; among new rows for one key the first by ``seq`` wins.

    Returns (new table, refused rows with a reason).
    """
    cols = target.columns
    fresh = rows.join(target.select(*keys).distinct(), keys, "left_anti")
    first = fresh.groupBy(*keys).agg(F.min("seq").alias("_first"))
    tagged = rows.join(first, keys, "left")
    inserted = tagged.where(F.col("seq") == F.col("_first"))
    refused = tagged.where(F.col("_first").isNull() | (F.col("seq") != F.col("_first"))).withColumn(
        "Reason", F.when(F.col("_first").isNull(), "exists").otherwise("repeat"))
    return target.unionByName(inserted.select(*cols)), refused.drop("_first")


def parse_client_time(c: str | Column) -> Column:
    """ISO-8601 text from a client as a wall-clock UTC timestamp, whole seconds.

    Text without a zone suffix is taken as UTC, whatever the session zone.
    Unparseable text gives null instead of failing the job.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    zoned = text.rlike(r"[0-9](Z|[+-][0-9]{2}(:?[0-9]{2})?)$") & text.contains(":")
    instant = F.try_to_timestamp(F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))))
    local = F.date_trunc("second", instant).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)


# Records that live inside another table's rows: the table, the column that holds them, and their key.
INSIDE = {
    "participants": ("accounts", "participant", "Participant_ID"),
    "judges": ("accounts", "judge", "JudgeID"),
    "sponsors": ("accounts", "sponsor", "Sponsor_ID"),
    "rounds": ("contests", "rounds", "RoundID"),
}
# What a delete does to the records that refer to the deleted one, parents before children: (parent, child, child's
# column, action). 'cascade' deletes them, 'remove' takes them out of a nested list, 'set_null' clears the column, and
# 'restrict' refuses the delete.
EDGES = [
    ("packages", "contracts", "PackageID", "restrict"),
    ("packages", "accounts", "requests.PackageID", "restrict"),
    ("rooms", "lodging", "stays.RoomID", "restrict"),
    ("categories", "contests", "CategoryID", "set_null"),
    ("judges", "contests", "panel.JudgeID", "remove"),
    ("judges", "scores", "JudgeID", "cascade"),
    ("participants", "entries", "ParticipantID", "cascade"),
    ("participants", "scores", "ParticipantID", "cascade"),
    ("sponsors", "contracts", "SponsorID", "cascade"),
    ("contests", "entries", "EventID", "cascade"),
    ("rounds", "bookings", "Event_RoundID", "cascade"),
    ("rounds", "scores", "RoundID", "cascade"),
    ("venues", "bookings", "VenueID", "cascade"),
    ("contracts", "payments", "ContractID", "cascade"),
    ("entries", "payments", "RegistrationID", "cascade"),
    ("entries", "lodging", "RegistrationID", "cascade"),
]


def _key(record: str) -> str:
    return INSIDE[record][2] if record in INSIDE else PRIMARY_KEY[record]


def _restricted(tables: dict[str, DataFrame], record: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(keys that may go, refused keys with the table that still uses them)."""
    refused = keys.sparkSession.createDataFrame([], "RecordID long, BlockedBy string")
    free = keys
    for parent, child, col, action in EDGES:
        if parent == record and action == "restrict" and child in tables:
            ref = F.explode(col) if "." in col else F.col(col)
            used = tables[child].select(ref.alias("_gone")).distinct()
            blocked = free.join(used, "_gone", "left_semi")
            refused = refused.unionByName(blocked.select(F.col("_gone").alias("RecordID"), F.lit(child).alias("BlockedBy")))
            free = free.join(used, "_gone", "left_anti")
    return free, refused


def _without_elements(df: DataFrame, key: str, col: str, gone: DataFrame) -> DataFrame:
    """``df`` without the elements of a nested list that refer to ``gone``; the others keep their order."""
    held, field = col.split(".")
    hit = df.select(F.col(key).alias("_row"), F.explode(col).alias("_gone")).join(gone, "_gone", "left_semi") \
        .groupBy("_row").agg(F.collect_set("_gone").alias("_ids"))
    left = F.filter(held, lambda x: ~F.coalesce(F.array_contains("_ids", x[field]), F.lit(False)))
    return df.join(hit, F.col(key) == F.col("_row"), "left").select(*[left.alias(c) if c == held else F.col(c) for c in df.columns])


def cascade(tables: dict[str, DataFrame], deleted: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``tables`` without the records in ``deleted`` and all that hangs on them.

    ``deleted`` has a frame of keys for each kind of record: a table of
    ``tables``, or one of :data:`INSIDE`. A deleted contest takes its rounds along,
    with their bookings and scores. Rows that referred to nothing before stay.
    """
    out, gone = dict(tables), {}

    def add(record: str, keys: DataFrame) -> None:
        keys = keys.where("_gone is not null")
        gone[record] = gone[record].unionByName(keys) if record in gone else keys

    for record, keys in deleted.items():
        add(record, keys.select(F.col(_key(record)).cast("long").alias("_gone")))
        if record in INSIDE:
            table, held, key = INSIDE[record]
            if table == "accounts" and table in out:
                ids = gone[record].distinct()
                j = out[table].join(ids, F.col(f"{held}.{key}") == F.col("_gone"), "left")
                out[table] = j.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == held else F.col(c)
                                        for c in out[table].columns])
        else:
            out[record] = out[record].join(gone[record].distinct(), F.col(_key(record)) == F.col("_gone"), "left_anti")
        if record == "contests":
            held = tables[record].join(gone[record].distinct(), F.col("Event_ID") == F.col("_gone"), "left_semi")
            add("rounds", held.select(F.explode("rounds.RoundID").alias("_gone")))
    for parent, child, col, action in EDGES:
        if parent not in gone or child not in out or action == "restrict":
            continue
        ids, df = gone[parent].distinct(), out[child]
        if action == "cascade":
            if any(p == child for p, *_ in EDGES):
                add(child, df.join(ids, F.col(col) == F.col("_gone"), "left_semi").select(F.col(PRIMARY_KEY[child]).alias("_gone")))
            out[child] = df.join(ids, F.col(col) == F.col("_gone"), "left_anti")
        elif action == "remove":
            out[child] = _without_elements(df, PRIMARY_KEY[child], col, ids)
        else:
            out[child] = df.join(ids, F.col(col) == F.col("_gone"), "left").select(
                *[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == col else F.col(c) for c in df.columns])
    return out


def cascade_delete(tables: dict[str, DataFrame], table: str, keys: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``keys`` (a frame with the table's key column) from ``table``, and all that hangs on them.

    A record that another table still uses on a 'restrict' edge is refused and
    kept. Returns the new tables, and the refused keys with the blocking table.
    """
    free, refused = _restricted(tables, table, keys.select(F.col(_key(table)).cast("long").alias("_gone")).distinct())
    return cascade(tables, {table: free.withColumnRenamed("_gone", _key(table))}), refused


__all__ = [
    "append_rows", "lookup", "with_status", "owned_by", "by_priority", "by_domain", "affected_venues",
    "check_unique", "remap_keys", "update_rows", "follow_moves", "transition", "upsert", "insert_if_absent", "parse_client_time",
    "cascade", "cascade_delete", "EDGES", "INSIDE",
]
