"""Builders of small made-up request and office tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from qualcube.plans import service_requests as sr

BRONZE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in sr.REQUEST_COLUMNS]
    + [StructField("source_file", StringType()), StructField("line_no", LongType()),
       StructField("ingested_at", TimestampNTZType())]
)

# A valid made-up request; each test case changes one field of it.
BASE = dict(
    request_id="REQ-0001", citizen_id="CIT-1", office_id="OF-001", channel="web", request_type="reclamo",
    category="transporte", subcategory="sub", created_at="2024-03-10T10:00:00", closed_at="2024-03-12T16:00:00",
    status="cerrado", priority="media", satisfaction_rating="4", resolution_hours="54", cost_soles="10.5",
    department="dep", province="prov", district="dist", latitude="-12.0", longitude="-77.0",
    contact_email="a@b.pe", contact_phone="912345678",
)

# Made-up office directory; the last office has no usable category, phone or address.
OFFICES = [
    ("OF-001", "Water and Drains", "agua", "044-210-3300", "water@town.example"),
    ("OF-002", "Clinics", "salud", "(044) 2103301", "clinics@town.example"),
    ("OF-003", "Street Lights", "alumbrado", "44 210 33 02", "lights@town.example"),
    ("OF-004", "Buses", "transporte", "0442103303", "buses@town.example"),
    ("OF-005", "Markets", "mercados", "0442103304", "markets@town.example"),
    ("OF-040", "Archive", "desconocida", "ask inside", "archive(at)town.example"),
]

FOUR_DIGIT_IDS = sr.SilverOptions(id_pattern=r"^REQ-[0-9]{4}$")


def bronze(spark, rows):
    """Bronze rows from dicts of changes to BASE; file order is the list order."""
    out = []
    for i, change in enumerate(rows):
        r = {**BASE, **change}
        out.append(tuple(r[c] for c in sr.REQUEST_COLUMNS)
                   + ("landed/2024-03-13/batch.csv", i + 1, dt.datetime(2024, 3, 13, 8, 0)))
    return sr.map_null_words(spark.createDataFrame(out, BRONZE_SCHEMA))


def offices(spark, rows=OFFICES):
    raw = spark.createDataFrame(rows, list(sr.OFFICE_COLUMNS)).withColumn("_pos", F.monotonically_increasing_id())
    return sr.clean_offices(raw.coalesce(1), [F.col("_pos")])
