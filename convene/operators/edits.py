"""Staff edits and status changes of stored records, as one ordered batch over several tables.

An edit is a row (``seq``, ``TableName``, ``RecordID``, ``Changes``): ``Changes`` maps
column names to new values as text. An edit is applied whole or refused with
a reason; a refused edit changes nothing for later ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convene.functions import null_safe_bool
from convene.operators.integrity import leaf_rules
from convene.operators.rows import follow_moves
from convene.schema import PRIMARY_KEY, TABLES

#: Columns that staff may edit; True for those that may not be left empty.
EDITABLE = {
    "contests": {"EventName": True, "EventDescription": True, "Rules": False, "CategoryID": True, "MaxParticipants": True,
                 "EventDateTime": True, "RegistrationFee": True},
    "rooms": {"RoomNumber": False, "Capacity": True, "Price": True, "AvailabilityStatus": True},
    "packages": {"PackageName": True, "PackageDetails": True, "PackageCost": True},
    "lodging": {"NumberOfPeople": True, "Budget": True, "AccommodationStatus": True},
}
#: Statuses that change along allowed moves only. A cancelled request stays cancelled.
MOVES = {("lodging", "AccommodationStatus"): [("Requested", "Allocated"), ("Requested", "Cancelled"), ("Allocated", "Cancelled")]}
#: Columns whose values no two records share.
UNIQUE = {("rooms", "RoomNumber")}
REFERENCES = {("contests", "CategoryID"): "categories"}


def _value(column: str) -> Column:
    """The new text for a column, null where it is empty or not edited."""
    text = F.try_element_at("Changes", F.lit(column))
    return F.when(F.trim(text) != "", text)


def _typed(table: str, column: str) -> Column:
    return _value(column).try_cast(TABLES[table][column].dataType)


def _edited(column: str) -> Column:
    return F.coalesce(F.map_contains_key("Changes", F.lit(column)), F.lit(False))


def _checked(name: str, edits: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One table's edits with ``Reason``: what an edit alone, or against the stored records, does wrong."""
    columns, key = EDITABLE[name], PRIMARY_KEY[name]
    known = tables[name].select(F.col(key).alias("RecordID")).distinct().withColumn("_known", F.lit(True))
    out = edits.join(known, "RecordID", "left")
    strange = F.coalesce(F.exists(F.map_keys("Changes"), lambda c: ~c.isin(list(columns))), F.lit(True)) | (F.size("Changes") == 0)
    empty, bad = F.lit(False), F.lit(False)
    for c, needed in columns.items():
        value = _typed(name, c)
        if needed:
            empty |= _edited(c) & _value(c).isNull()
        bad |= _value(c).isNotNull() & value.isNull()
        for _, wrong in leaf_rules(name, c, c):
            bad |= null_safe_bool(wrong(value))
    reason = F.when(F.col("_known").isNull(), "unknown_record").when(strange, "unknown_field").when(empty, "missing_field").when(bad, "bad_value")
    for (table, c), parent in REFERENCES.items():
        if table == name:
            ids = tables[parent].select(F.col(PRIMARY_KEY[parent]).alias("_ref")).distinct()
            out = out.join(ids, _typed(name, c) == F.col("_ref"), "left")
            reason = reason.when(_value(c).isNotNull() & F.col("_ref").isNull(), "unknown_reference")
    return out.select(*edits.columns, reason.alias("Reason"))


def _first_come(edits: DataFrame, stored: DataFrame, key: str, column: str) -> DataFrame:
    """Refuse values that another record holds, or that an earlier edit gave to another.

    What an edit gives up stays taken until the whole batch is decided.
    """
    held = stored.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")) \
        .agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    asked = edits.withColumn("_value", F.when(F.col("Reason").isNull(), _value(column))).join(held, "_value", "left")
    taken = F.coalesce((F.col("_low") != F.col("RecordID")) | (F.col("_high") != F.col("RecordID")), F.lit(False))
    first = asked.where(~taken).where("_value is not null").groupBy("_value").agg(F.min(F.struct("seq", "RecordID")).alias("_first"))
    return asked.join(first, "_value", "left").select(*[
        F.when(taken | null_safe_bool(F.col("_first.RecordID") != F.col("RecordID")), "value_taken").otherwise(F.col(c)).alias(c)
        if c == "Reason" else F.col(c) for c in edits.columns])


def decide_edits(edits: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every edit with its ``Decision``, applied or refused, and the ``Reason`` of a refusal."""
    parts = [edits.where(~F.coalesce(F.col("TableName").isin(list(EDITABLE)), F.lit(False))).withColumn("Reason", F.lit("unknown_table"))]
    for name in EDITABLE:
        part, key = _checked(name, edits.where(F.col("TableName") == name), tables), PRIMARY_KEY[name]
        for table, column in UNIQUE:
            if table == name:
                part = _first_come(part, tables[name], key, column)
        for (table, column), rules in MOVES.items():
            if table == name:
                asked = part.where(F.col("Reason").isNull() & _edited(column)).select("seq", "RecordID", _value(column).alias("To"))
                stored = tables[name].select(F.col(key).alias("RecordID"), F.col(column).alias("From"))
                refused = follow_moves(asked, stored, "RecordID", rules).where("not Allowed").select("seq", "RecordID", F.lit("move_not_allowed").alias("_no"))
                part = part.join(refused, ["seq", "RecordID"], "left").withColumn("Reason", F.coalesce("Reason", "_no")).select(*part.columns)
        parts.append(part)
    decided = reduce(DataFrame.unionByName, parts)
    return decided.select("seq", "TableName", "RecordID", F.when(F.col("Reason").isNull(), "applied").otherwise("refused").alias("Decision"), "Reason")


def tables_after_edits(edits: DataFrame, decisions: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The editable tables with all applied edits; of several values for one column the last stays."""
    done = edits.join(decisions.where("Decision = 'applied'").select("seq", "TableName", "RecordID"), ["seq", "TableName", "RecordID"])
    out = {}
    for name, columns in EDITABLE.items():
        last = done.where(F.col("TableName") == name).groupBy("RecordID").agg(*[
            F.max(F.when(_edited(c), F.struct("seq", _typed(name, c).alias("value")))).alias(f"_{c}") for c in columns])
        out[name] = tables[name].join(last, F.col(PRIMARY_KEY[name]) == F.col("RecordID"), "left").select(*[
            F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in tables[name].columns])
    return out
