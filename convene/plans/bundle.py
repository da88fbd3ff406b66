"""The reporting job: every report section written as JSON records.

Sections are grouped as the report pages request them:
contests (with category participation), money (with sponsor details),
venues (with bookings), lodging (occupancy with the room list) and people
(university demographics with daily registrations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.operators import catalog as C
from convene.operators import reports as A
from convene.operators import scheduling as V
from convene.plans.clock import AS_OF
from convene.sources import Tables, export_json
from convene.session import checkpoint_root


def report_sections(t: Tables, as_of: str = AS_OF) -> dict[tuple[str, str], DataFrame]:
    return {
        ("event", "events"): A.event_report(t.contests, t.entries, t.categories, as_of),
        ("event", "categories"): A.category_participation(t.contests, t.entries, t.categories),
        ("financial", "revenue"): A.financial_report(t.contests, t.contracts, t.packages, t.rooms),
        ("financial", "sponsors"): C.sponsor_details(t.contracts, t.accounts, t.packages),
        ("venue", "utilization"): A.venue_utilization(t.venues, t.bookings, t.contests),
        ("venue", "bookings"): V.venue_bookings(t.bookings, t.venues, t.contests),
        ("accommodation", "occupancy"): A.occupancy_summary(t.rooms),
        ("accommodation", "rooms"): A.room_report(t.rooms, t.lodging, t.entries, t.accounts),
        ("participant", "universities"): A.university_demographics(t.accounts, t.entries),
        ("participant", "registrations"): A.daily_registrations(t.entries),
    }


def export_reports(spark: SparkSession, root: str, out: str, as_of: str = AS_OF) -> DataFrame:
    """Write every section to ``out/<report>/<section>`` and return rows written per section."""
    manifest = None
    for (report, section), df in report_sections(Tables(spark, root), as_of).items():
        path = f"{out}/{report}/{section}"
        export_json(df, path)
        written = spark.read.text(path).agg(F.count(F.lit(1)).alias("Rows")).select(
            F.lit(report).alias("Report"), F.lit(section).alias("Section"), F.lit(path).alias("Path"), "Rows"
        )
        manifest = written if manifest is None else manifest.unionByName(written)
    return manifest


def report_bundle_export(spark: SparkSession, root: str) -> DataFrame:
    """Run the reporting job into a fresh folder under the shared checkpoint folder."""
    import uuid

    out = f"{checkpoint_root(spark)}/report_bundle/{uuid.uuid4().hex}"
    return export_reports(spark, root, out)
