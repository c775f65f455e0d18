"""Table layout, defaults and the Bronze -> Silver -> Gold transformations of the citizen
service-request workload: requests (``service_requests``) and an office directory
(``offices``), both landed as text.

Silver cleaning follows the established two-pass behaviour: the rules see the table after a
first cleaning pass, and the surviving rows get a second pass before deduplication. The second
pass matters for three things only, which is all that is recomputed here: lower-cased null
words ('NONE' becomes 'none' in pass one and null in pass two), and resolution hours re-derived
from dates without time of day.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualcube.functions.numeric import finite, parse_double, within
from qualcube.functions.temporal import parse_iso_timestamp
from qualcube.operators import rules as R
from qualcube.operators.cleaning import backfill_duration_expr, bucket_unlisted, email_or_null, phone_or_null, recode_expr
from qualcube.operators.cube import KpiSpec, kpi_cube
from qualcube.operators.dedup import keep_best, keep_first, row_completeness
from qualcube.operators.lookups import enrich
from qualcube.functions.text import EMAIL_PATTERN, null_words, strip_ws

# The 21 data columns of a request, in landed order.
REQUEST_COLUMNS: tuple[str, ...] = (
    "request_id", "citizen_id", "office_id", "channel", "request_type", "category", "subcategory",
    "created_at", "closed_at", "status", "priority", "satisfaction_rating", "resolution_hours",
    "cost_soles", "department", "province", "district", "latitude", "longitude", "contact_email",
    "contact_phone",
)
# Lineage of a landed line: its file, its line number and when the file was loaded.
LINEAGE: tuple[str, ...] = ("source_file", "line_no", "ingested_at")
BRONZE_COLUMNS: tuple[str, ...] = REQUEST_COLUMNS + LINEAGE
# File order of landed lines.
FILE_ORDER: tuple[str, ...] = ("ingested_at", "source_file", "line_no")

OFFICE_COLUMNS: tuple[str, ...] = (
    "office_id", "office_name", "categoria_principal", "telefono_contacto", "email_contacto",
)

# Request columns that are lower-cased when cleaned.
CATEGORICALS: tuple[str, ...] = (
    "channel", "request_type", "category", "subcategory", "priority", "department", "province",
    "district", "status",
)
NUMERIC_COLUMNS: tuple[str, ...] = ("resolution_hours", "cost_soles", "satisfaction_rating", "latitude", "longitude")
TIMESTAMP_COLUMNS: tuple[str, ...] = ("created_at", "closed_at")

STATUS_FIXES = {"cerrrado": "cerrado"}
OFFICE_CATEGORY_FIXES = {"desconocida": "otra"}
ALLOWED_STATUS: tuple[str, ...] = ("abierto", "en_proceso", "cerrado", "anulado")
ALLOWED_CHANNEL: tuple[str, ...] = ("web", "presencial", "callcenter", "app", "email")
# Landed request ids are 'REQ-' and 11 digits.
REQUEST_ID_PATTERN = r"^REQ-[0-9]{11}$"
RATING_RANGE = (1.0, 5.0)
# Coordinates kept by cleaning (latitude lo, hi, longitude lo, hi) and accepted by validation.
CLEANING_BOX = (-19.5, -0.5, -82.5, -68.0)
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)
REQUEST_PHONE_DIGITS = 9
OFFICE_PHONE_MIN_DIGITS = 7
REQUIRED_FIELDS: tuple[str, ...] = ("request_id", "office_id", "created_at", "status", "category")

# Gold: dimensions of the cube and the columns normalized with an 'unknown' label.
UNKNOWN = "desconocido"
GOLD_NORMALIZED: tuple[str, ...] = (
    "category", "subcategory", "request_type", "channel", "status", "priority", "department",
    "province", "district",
)
GOLD_DIMENSIONS: tuple[str, ...] = (
    "category", "request_type", "channel", "status", "priority", "department", "province",
    "district", "office_id", "office_name", "categoria_principal",
)
KPIS = KpiSpec()


@dataclass(frozen=True)
class SilverOptions:
    """Behaviour switches of the Silver build. Defaults follow the established pipeline; the
    documented alternatives are options."""

    id_pattern: str = REQUEST_ID_PATTERN
    # Null the close date as well as the hours when a request closes before it was created.
    null_inverted_end: bool = False
    # Hours-versus-dates coherence: tolerance in hours and whether a violation discards.
    coherence_tolerance: float = 24.0
    coherence_discards: bool = False
    # Country code stripped from phone digits longer than the expected length.
    phone_strip_prefix: str | None = None
    # Compare stated hours with the exact times of opening and closing instead of whole days.
    coherence_exact: bool = False
    # Label for a missing or unlisted status, which then breaks no rule.
    other_status: str | None = None


DOCUMENTED_RULES = SilverOptions(
    null_inverted_end=True, coherence_tolerance=1.0, coherence_discards=True, coherence_exact=True,
    phone_strip_prefix="51",
)


# ---------------------------------------------------------------------------------------------
# Bronze

def map_null_words(df: DataFrame, cols=REQUEST_COLUMNS) -> DataFrame:
    """Bronze load rule: a value exactly equal to a null word becomes null; nothing is trimmed."""
    return df.withColumns({c: null_words(c) for c in cols})


# ---------------------------------------------------------------------------------------------
# Offices

def clean_offices(raw: DataFrame, order: list[Column]) -> DataFrame:
    """Silver office dimension: trimmed text without null words, lower-cased category with
    'desconocida' recoded to 'otra', phone digits (at least 7) and well-formed e-mail; the first
    row per office id in file order (``order``), null ids forming one group."""
    ordered = raw.select(*OFFICE_COLUMNS, *[o.alias(f"_ord{i}") for i, o in enumerate(order)])
    cleaned = each(ordered, (OFFICE_COLUMNS, strip_ws, null_words))
    cleaned = cleaned.withColumns({
        "categoria_principal": recode_expr(F.lower("categoria_principal"), OFFICE_CATEGORY_FIXES),
        "telefono_contacto": phone_or_null(F.col("telefono_contacto"), min_len=OFFICE_PHONE_MIN_DIGITS),
        "email_contacto": email_or_null(F.col("email_contacto")),
    })
    first = keep_first(cleaned, "office_id", [F.col(f"_ord{i}") for i in range(len(order))])
    return first.select(*OFFICE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Requests: pass one, rules, pass two, deduplication

def each(df: DataFrame, *groups) -> DataFrame:
    """``df`` with every group's steps applied to each of its columns; a group is (columns of one type, step, ...).

    One expression over an array treats a group's columns alike. Written out per column, the steps of a wide table make a
    method so long that the JVM never compiles it, and rows take several times as long."""
    cols = {c: (g, i) for g, (names, *_) in enumerate(groups) for i, c in enumerate(names)}
    done = df.select(*[c for c in df.columns if c not in cols], *[
        reduce(lambda values, step: F.transform(values, lambda v: step(v)), steps, F.array(*names)).alias(f"_each{g}")
        for g, (names, *steps) in enumerate(groups)])
    return done.select(*[F.get(f"_each{cols[c][0]}", F.lit(cols[c][1])).alias(c) if c in cols else c for c in df.columns])


def clean_requests_pass_one(bronze: DataFrame, offices: DataFrame, opts: SilverOptions = SilverOptions(),
                            keep_landed: bool = False) -> DataFrame:
    """First cleaning pass over Bronze rows; every row is kept.

    Adds the ``_category_known`` marker for the rules and ``_office_as_landed`` (the cleaned
    office id before unknown ids are nulled). Lineage columns pass through; with
    ``keep_landed`` the Bronze row itself rides along as the struct ``_landed``.
    """
    if keep_landed:
        bronze = bronze.withColumn("_landed", F.struct(*BRONZE_COLUMNS))
    extra = ("_landed",) if keep_landed else ()
    text = each(bronze.select(*BRONZE_COLUMNS, *extra), (REQUEST_COLUMNS, strip_ws, null_words))
    lat_lo, lat_hi, lon_lo, lon_hi = CLEANING_BOX
    typed = each(text, (CATEGORICALS, F.lower), (NUMERIC_COLUMNS, parse_double, finite), (TIMESTAMP_COLUMNS, parse_iso_timestamp))
    typed = typed.withColumnsRenamed({"created_at": "_created_ts", "closed_at": "_closed_ts"}).withColumns({
        "_open_hours": (F.unix_micros(F.col("_closed_ts").cast("timestamp")) - F.unix_micros(F.col("_created_ts").cast("timestamp"))) / 3.6e9,
        "status": recode_expr(F.col("status"), STATUS_FIXES),
        "resolution_hours": backfill_duration_expr(F.col("resolution_hours"), F.col("_created_ts"), F.col("_closed_ts")),
        "satisfaction_rating": within("satisfaction_rating", *RATING_RANGE),
        "latitude": within("latitude", lat_lo, lat_hi),
        "longitude": within("longitude", lon_lo, lon_hi),
        "contact_email": email_or_null(F.col("contact_email")),
        "contact_phone": phone_or_null(
            F.col("contact_phone"), REQUEST_PHONE_DIGITS, REQUEST_PHONE_DIGITS, opts.phone_strip_prefix
        ),
        "created_at": F.to_date("_created_ts"),
        "closed_at": (
            F.when(~F.coalesce(F.col("_closed_ts") < F.col("_created_ts"), F.lit(False)), F.to_date("_closed_ts"))
            if opts.null_inverted_end else F.to_date("_closed_ts")
        ),
    }).drop("_created_ts", "_closed_ts")
    if opts.other_status:
        typed = bucket_unlisted(typed, "status", ALLOWED_STATUS, opts.other_status).fillna(opts.other_status, ["status"])

    known_ids = offices.select(F.col("office_id").alias("_oid")).where(F.col("_oid").isNotNull()).distinct()
    known_ids = known_ids.withColumn("_office_known", F.lit(True))
    categories = offices.select(F.lower("categoria_principal").alias("_cat")).where(F.col("_cat").isNotNull()).distinct()
    categories = categories.withColumn("_category_known", F.lit(True))

    # a null category is compared as the text 'nan', as the established rule does
    cat_key = F.coalesce(F.col("category"), F.lit("nan"))
    joined = (typed
              .join(known_ids, typed["office_id"] == known_ids["_oid"], "left")
              .join(categories, cat_key == categories["_cat"], "left"))
    return joined.select(
        *[F.when(F.col("_office_known"), F.col(c)).alias(c) if c == "office_id" else F.col(c) for c in REQUEST_COLUMNS],
        *[F.col(c) for c in LINEAGE],
        F.coalesce(F.col("_category_known"), F.lit(False)).alias("_category_known"),
        F.col("office_id").alias("_office_as_landed"), "_open_hours",
        *[F.col(c) for c in extra],
    )


# The fourteen rules in log order, with whether each discards the row (default options).
RULE_NAMES: tuple[tuple[str, bool], ...] = (
    ("request_id_not_null", True), ("request_id_pattern", True), ("status_allowed", True),
    ("channel_allowed", True), ("satisfaction_rating_range", True), ("latitude_range", True),
    ("longitude_range", True), ("closed_after_created", True), ("resolution_hours_coherent", False),
    ("category_in_oficinas", True), ("email_format", True), ("phone_format", True),
    ("required_fields", True), ("request_id_duplicates", False),
)


def request_rules(opts: SilverOptions = SilverOptions()) -> list[R.Rule]:
    """The fourteen named rules, in log order. Rules see pass-one values."""
    return [
        R.not_null("request_id_not_null", "request_id"),
        R.matches("request_id_pattern", "request_id", opts.id_pattern),
        R.one_of("status_allowed", "status", (*ALLOWED_STATUS, *filter(None, [opts.other_status]))),
        R.one_of("channel_allowed", "channel", ALLOWED_CHANNEL),
        R.in_range("satisfaction_rating_range", "satisfaction_rating", *RATING_RANGE),
        R.in_range("latitude_range", "latitude", *LATITUDE_RANGE),
        R.in_range("longitude_range", "longitude", *LONGITUDE_RANGE),
        R.ordered("closed_after_created", "created_at", "closed_at", where=F.col("status") == "cerrado"),
        R.coherent("resolution_hours_coherent", "created_at", "closed_at", "resolution_hours",
                   opts.coherence_tolerance, opts.coherence_discards, "_open_hours" if opts.coherence_exact else None),
        R.references("category_in_oficinas", "_category_known"),
        R.email_shape("email_format", "contact_email", EMAIL_PATTERN),
        R.digit_count("phone_format", "contact_phone", REQUEST_PHONE_DIGITS),
        R.required("required_fields", REQUIRED_FIELDS),
        R.unique("request_id_duplicates", "request_id"),
    ]


def tag_requests(bronze: DataFrame, offices: DataFrame, opts: SilverOptions = SilverOptions(),
                 keep_landed: bool = False) -> DataFrame:
    """Pass-one rows with ``failed_rules`` and ``_discard``."""
    return R.tag_violations(clean_requests_pass_one(bronze, offices, opts, keep_landed), request_rules(opts))


def clean_requests_pass_two(valid: DataFrame) -> DataFrame:
    """Second pass over valid rows: lower-cased null words become null, and missing hours are
    re-derived from the dates (24 x the day gap), null when the close date is earlier."""
    inverted = F.coalesce(F.col("closed_at") < F.col("created_at"), F.lit(False))
    day_gap = F.datediff("closed_at", "created_at").cast("double") * 24.0
    hours = F.when(~inverted, F.coalesce(F.col("resolution_hours"), day_gap))
    return valid.withColumns({
        **{c: null_words(c) for c in CATEGORICALS},
        "resolution_hours": F.when(hours >= 0, hours),
    })


def keep_order() -> list[Column]:
    """Deduplication order: later creation date, then more non-null fields, then later in file
    order. Requests without a creation date lose."""
    return [F.col("created_at"), row_completeness(REQUEST_COLUMNS), *[F.col(c) for c in FILE_ORDER]]


def valid_requests(tagged: DataFrame, *others: str) -> DataFrame:
    """Valid rows after pass two, with lineage and the columns ``others``."""
    return clean_requests_pass_two(tagged.where(~F.col("_discard")).select(*REQUEST_COLUMNS, *LINEAGE, *others))


def silver_state(tagged: DataFrame) -> DataFrame:
    """Valid rows after pass two, one per request id: the 21 Silver columns plus lineage."""
    return keep_best(valid_requests(tagged), "request_id", keep_order())


def silver_requests(state: DataFrame) -> DataFrame:
    """The published Silver request table: the 21 typed columns."""
    return state.select(*REQUEST_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Gold

def gold_rows(silver: DataFrame, offices: DataFrame) -> DataFrame:
    """Silver requests left-joined to Silver offices, with the nine categorical columns
    normalized ('desconocido' for null, '', 'nan', 'none'), status typo fixed, negative hours
    and out-of-range ratings nulled and cost made absolute."""
    joined = enrich(silver, offices, "office_id")

    def label(c: Column) -> Column:
        return F.when(c.isNull() | c.isin("", "nan", "none"), F.lit(UNKNOWN)).otherwise(c)

    norm = each(joined, (GOLD_NORMALIZED, strip_ws, F.lower, label))
    return norm.withColumns({
        "status": recode_expr(F.col("status"), STATUS_FIXES),
        "resolution_hours": F.when(F.col("resolution_hours") >= 0, F.col("resolution_hours")),
        "satisfaction_rating": within("satisfaction_rating", *RATING_RANGE),
        "cost_soles": F.abs("cost_soles"),
    }).select(*joined.columns)


def gold_cube(rows: DataFrame) -> DataFrame:
    """The 33-column Gold cube over normalized request rows."""
    return kpi_cube(rows, GOLD_DIMENSIONS, KPIS)
