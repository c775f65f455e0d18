"""Bronze -> Silver jobs: the office dimension, the request table, its quality log and report,
the rejected and deduplicated-away rows, and Silver-level reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualcube.functions.numeric import to_double, within
from qualcube.functions.temporal import parse_iso_timestamp
from qualcube.functions.text import digits_only, matches_email, strip_ws
from qualcube.operators import rules as R
from qualcube.operators.dedup import dropped_by_keep_best
from qualcube.operators.profiling import duplicate_count, iqr_outliers, null_profile, value_distribution
from qualcube.operators.quantiles import exact_quantiles
from qualcube.plans import service_requests as sr
from qualcube.plans.inputs import bronze_requests, raw_offices, silver_offices
from qualcube.sources.layers import read_layer, write_layer
from qualcube.sources.workspace import new_run_dir
from qualcube.plans.stored import stored
from qualcube.plans.sqltext import with_layers


def build_silver(bronze: DataFrame, offices: DataFrame, opts: sr.SilverOptions = sr.SilverOptions()) -> DataFrame:
    """Silver state (21 columns plus lineage) from Bronze rows and the Silver office table."""
    return sr.silver_state(sr.tag_requests(bronze, offices, opts))


def silver_state_for(spark: SparkSession, base_dir: str, opts: sr.SilverOptions = sr.SilverOptions()) -> DataFrame:
    return build_silver(bronze_requests(spark, base_dir), silver_offices(spark, base_dir), opts)


def silver_for(spark: SparkSession, base_dir: str, opts: sr.SilverOptions = sr.SilverOptions()) -> DataFrame:
    return sr.silver_requests(silver_state_for(spark, base_dir, opts))


def stored_silver_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Silver state as a stored table (built once per session for these inputs)."""
    return stored(spark, base_dir, "silver_state", ("service_requests", "offices"),
                  lambda: silver_state_for(spark, base_dir))


def stored_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return sr.silver_requests(stored_silver_state(spark, base_dir))


# --- jobs -------------------------------------------------------------------------------------

def silver_offices_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw office directory into the Silver office table and write it."""
    path = write_layer(silver_offices(spark, base_dir), new_run_dir(spark, "silver_offices"))
    return read_layer(spark, path)


def silver_requests_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze to Silver for requests: clean, type, validate with the fourteen rules, discard
    failing rows, keep one row per request id; writes Silver and returns it."""
    path = write_layer(silver_for(spark, base_dir), new_run_dir(spark, "silver_requests"))
    return read_layer(spark, path)


def silver_requests_documented_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver under the documented options: inverted close dates nulled, a one-hour hours
    tolerance that discards, and the +51 country code stripped from phones."""
    return silver_for(spark, base_dir, sr.DOCUMENTED_RULES)


def silver_quality_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, valid and discarded rows and one violation count per rule (section, name,
    value, discards)."""
    opts = sr.SilverOptions()
    tagged = sr.tag_requests(bronze_requests(spark, base_dir), silver_offices(spark, base_dir), opts)
    return R.quality_log(tagged, sr.request_rules(opts))


def rejected_requests_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Bronze row that fails a discarding rule, as landed, with the rules it failed
    (``failed_rules``, row rules in log order). The landed row travels with its cleaned values,
    so setting it aside is a filter, with no join back to Bronze."""
    tagged = sr.tag_requests(bronze_requests(spark, base_dir), silver_offices(spark, base_dir), keep_landed=True)
    return tagged.where(F.col("_discard")).select("_landed.*", "failed_rules")


def dedup_dropped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid request rows that lost deduplication to a better row of the same id, with the
    winner's position (file, line, load time). Repeats of the winning line itself are not
    listed. Valid rows are written first, as winners and losers are both found among them."""
    tagged = sr.tag_requests(bronze_requests(spark, base_dir), silver_offices(spark, base_dir))
    valid = read_layer(spark, write_layer(sr.valid_requests(tagged), new_run_dir(spark, "valid_requests")))
    lost = dropped_by_keep_best(valid, "request_id", sr.keep_order(), F.struct(*sr.FILE_ORDER))
    return lost.select(
        *sr.REQUEST_COLUMNS, *sr.LINEAGE,
        F.col("winner_position.source_file").alias("winner_source_file"),
        F.col("winner_position.line_no").alias("winner_line_no"),
        F.col("winner_position.ingested_at").alias("winner_ingested_at"),
    )


OUTLIER_COLUMNS = ("resolution_hours", "cost_soles", "satisfaction_rating")


def quality_report(bronze: DataFrame, offices_raw: DataFrame, silver: DataFrame, offices: DataFrame) -> DataFrame:
    """Quality report of both tables as rows (table_name, metric, column_name, count,
    fraction): row counts, nulls per clean column, duplicate keys, raw date-order, range and
    contact audits (missing raw values count as bad), and IQR outliers of clean measures."""
    def rows(df: DataFrame, table: str, items: list[tuple[str, str | None, object, object]]) -> DataFrame:
        structs = [
            F.struct(F.lit(table).alias("table_name"), F.lit(m).alias("metric"), F.lit(c).cast("string").alias("column_name"),
                     (cnt if cnt is not None else F.lit(None)).cast("bigint").alias("count"),
                     (fr if fr is not None else F.lit(None)).cast("double").alias("fraction"))
            for m, c, cnt, fr in items
        ]
        return df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")

    lat_lo, lat_hi, lon_lo, lon_hi = sr.CLEANING_BOX
    created = parse_iso_timestamp(strip_ws("created_at"))
    closed = parse_iso_timestamp(strip_ws("closed_at"))

    def bad_range(c: str, lo: float, hi: float):
        return F.count_if(~F.coalesce(within(to_double(strip_ws(c)), lo, hi).isNotNull(), F.lit(False)))

    raw_req = bronze.agg(
        F.count(F.lit(1)).alias("rows_raw"),
        duplicate_count("request_id").alias("dup"),
        F.count_if(F.coalesce(closed < created, F.lit(False))).alias("order"),
        bad_range("satisfaction_rating", *sr.RATING_RANGE).alias("rating"),
        bad_range("latitude", lat_lo, lat_hi).alias("lat"),
        bad_range("longitude", lon_lo, lon_hi).alias("lon"),
        F.count_if(F.length(digits_only(F.coalesce(F.col("contact_phone"), F.lit("")))) != sr.REQUEST_PHONE_DIGITS).alias("phone"),
        F.count_if(~F.coalesce(matches_email(strip_ws("contact_email")), F.lit(False))).alias("email"),
    )
    req_raw_rows = rows(raw_req, "solicitudes", [
        ("rows_raw", None, F.col("rows_raw"), None),
        ("duplicate_request_id_raw", "request_id", F.col("dup"), None),
        ("invalid_date_order_raw", None, F.col("order"), None),
        ("rating_out_of_range_raw", "satisfaction_rating", F.col("rating"), None),
        ("latitude_out_of_range_raw", "latitude", F.col("lat"), None),
        ("longitude_out_of_range_raw", "longitude", F.col("lon"), None),
        ("invalid_phone_raw", "contact_phone", F.col("phone"), None),
        ("invalid_email_raw", "contact_email", F.col("email"), None),
    ])
    clean_req = silver.agg(F.count(F.lit(1)).alias("n"), duplicate_count("request_id").alias("dup"))
    req_clean_rows = rows(clean_req, "solicitudes", [
        ("rows_clean", None, F.col("n"), None), ("duplicate_request_id_clean", "request_id", F.col("dup"), None),
    ])

    def nulls(df: DataFrame, table: str) -> DataFrame:
        p = null_profile(df)
        return p.select(F.lit(table).alias("table_name"), F.lit("nulls_clean").alias("metric"), "column_name",
                        F.col("nulls").cast("bigint").alias("count"), F.col("null_pct").alias("fraction"))

    outl = iqr_outliers(silver, OUTLIER_COLUMNS).select(
        F.lit("solicitudes").alias("table_name"), F.lit("outliers_clean").alias("metric"), "column_name",
        F.col("n_outliers").alias("count"), F.lit(None).cast("double").alias("fraction"))
    raw_off = offices_raw.agg(F.count(F.lit(1)).alias("n"), duplicate_count("office_id").alias("dup"))
    off_raw_rows = rows(raw_off, "oficinas", [
        ("rows_raw", None, F.col("n"), None), ("duplicate_office_id_raw", "office_id", F.col("dup"), None)])
    clean_off = offices.agg(F.count(F.lit(1)).alias("n"), duplicate_count("office_id").alias("dup"))
    off_clean_rows = rows(clean_off, "oficinas", [
        ("rows_clean", None, F.col("n"), None), ("duplicate_office_id_clean", "office_id", F.col("dup"), None)])
    parts = [req_raw_rows, req_clean_rows, nulls(silver, "solicitudes"), outl,
             off_raw_rows, off_clean_rows, nulls(offices, "oficinas")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality report for requests and offices, raw and clean."""
    offices = silver_offices(spark, base_dir)
    bronze = bronze_requests(spark, base_dir)
    silver = stored_silver(spark, base_dir)
    offices_raw = sr.map_null_words(raw_offices(spark, base_dir), sr.OFFICE_COLUMNS).select(*sr.OFFICE_COLUMNS)
    return quality_report(bronze, offices_raw, silver, offices)


def categorical_value_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values and their frequencies for each categorical column of Silver requests."""
    cols = ("channel", "request_type", "category", "subcategory", "status", "priority", "department", "province", "district")
    return value_distribution(stored_silver(spark, base_dir), cols)


def resolution_outliers(silver: DataFrame, k: float = 1.5) -> DataFrame:
    """Silver requests whose hours are IQR outliers (exact quartiles), with the quartiles."""
    q = exact_quantiles(silver, [], "resolution_hours", [0.25, 0.75]).scalar()
    q1, q3 = q[0], q[1]
    iqr = q3 - q1
    h = F.col("resolution_hours")
    side = F.when(h < q1 - k * iqr, F.lit("low")).when(h > q3 + k * iqr, F.lit("high"))
    out = silver.select("request_id", "resolution_hours", q1.alias("q1"), q3.alias("q3"), side.alias("side"))
    return out.where(F.col("side").isNotNull() & (F.col("q3") != F.col("q1")))


def resolution_outlier_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolution_outliers(stored_silver(spark, base_dir))


def incoherent_hours(silver: DataFrame, tolerance: float = 24.0) -> DataFrame:
    """Silver requests whose hours differ from 24 x the day gap by more than ``tolerance``."""
    gap = F.datediff("closed_at", "created_at").cast("double") * 24.0
    out = silver.select("request_id", "created_at", "closed_at", "resolution_hours", gap.alias("gap_hours"))
    return out.where(F.abs(F.col("resolution_hours") - F.col("gap_hours")) > tolerance)


def incoherent_hours_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return incoherent_hours(stored_silver(spark, base_dir))


def approx_iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """IQR outlier counts of Silver hours, cost and rating with approximate quartiles (rank
    error 1/10000, well inside 1%)."""
    return iqr_outliers(stored_silver(spark, base_dir), OUTLIER_COLUMNS, approx=True, accuracy=10000)


def _row_rule_counts(tagged: DataFrame) -> list:
    return [F.count_if(F.array_contains("failed_rules", r.name)).alias(r.name)
            for r in sr.request_rules() if r.is_row_rule]


def monthly_quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of creation (null for rows without a usable creation date): raw rows,
    discarded rows, discard rate and one violation count per rule. A repeated request id counts
    once for every row after its first, in the month of that row."""
    tagged = sr.tag_requests(bronze_requests(spark, base_dir), silver_offices(spark, base_dir))
    agg = tagged.groupBy(F.trunc("created_at", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if("_discard").alias("discarded_rows"), *_row_rule_counts(tagged))
    # Rows per id and month are summed first, so a hot id is a few rows when its months are ordered.
    rows = tagged.groupBy("request_id", F.trunc("created_at", "month").alias("m")).agg(F.count("*").alias("n"))
    first = F.row_number().over(Window.partitionBy("request_id").orderBy(F.col("m").asc_nulls_last())) == 1
    repeats = rows.select("m", (F.col("n") - first.cast("int")).alias("n")).groupBy("m").agg(F.sum("n").alias("request_id_duplicates"))
    agg = agg.join(repeats, F.col("month_start").eqNullSafe(F.col("m")), "left").drop("m").fillna(0, ["request_id_duplicates"])
    return agg.withColumn("discard_rate", F.try_divide(F.col("discarded_rows").cast("double"), F.col("raw_rows")))


def office_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per office id as landed (cleaned, before unknown ids are nulled): raw, valid and
    discarded rows, discard rate, and the directory's name when the office is known."""
    offices = silver_offices(spark, base_dir)
    tagged = sr.tag_requests(bronze_requests(spark, base_dir), offices)
    agg = tagged.groupBy(F.col("_office_as_landed").alias("office_id")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(~F.col("_discard")).alias("valid_rows"),
        F.count_if("_discard").alias("discarded_rows"))
    names = offices.select("office_id", "office_name", F.lit(True).alias("_known")).where(F.col("office_id").isNotNull())
    out = agg.join(names, "office_id", "left")
    return out.select(
        "office_id", "office_name", F.col("_known").isNotNull().alias("known_office"), "raw_rows",
        "valid_rows", "discarded_rows",
        F.try_divide(F.col("discarded_rows").cast("double"), F.col("raw_rows")).alias("discard_rate"))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

SILVER_OFFICES_SQL = with_layers("SELECT * FROM silver_offices", gold=False)
SILVER_REQUESTS_SQL = with_layers("SELECT * FROM silver", gold=False)
CATEGORICAL_VALUE_DISTRIBUTION_SQL = with_layers(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, count(*) / (SELECT count(*) FROM silver) AS share "
    f"FROM silver GROUP BY {c}"
    for c in ("channel", "request_type", "category", "subcategory", "status", "priority", "department", "province", "district")
), gold=False)
RESOLUTION_OUTLIER_REQUESTS_SQL = with_layers("""
SELECT request_id, resolution_hours, q1, q3, CASE WHEN resolution_hours < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM silver, (SELECT quantile_cont(resolution_hours, 0.25) AS q1, quantile_cont(resolution_hours, 0.75) AS q3 FROM silver)
WHERE q3 <> q1 AND (resolution_hours < q1 - 1.5 * (q3 - q1) OR resolution_hours > q3 + 1.5 * (q3 - q1))
""", gold=False)
INCOHERENT_HOURS_REQUESTS_SQL = with_layers("""
SELECT request_id, created_at, closed_at, resolution_hours, 24.0 * date_diff('day', created_at, closed_at) AS gap_hours
FROM silver WHERE abs(resolution_hours - 24.0 * date_diff('day', created_at, closed_at)) > 24
""", gold=False)
SILVER_QUALITY_LOG_SQL = with_layers("SELECT section, name, value, discards FROM (" + " UNION ALL ".join(
    [f"SELECT {i} AS _pos, 'summary' AS section, '{n}' AS name, {e} AS value, CAST(NULL AS BOOLEAN) AS discards FROM tagged_d"
     for i, (n, e) in enumerate([("total_records", "count(*)"), ("valid_records", "count(*) FILTER (WHERE NOT _discard)"),
                                 ("discarded_records", "count(*) FILTER (WHERE _discard)")])]
    + [f"SELECT {3 + i} AS _pos, 'errors_by_rule', '{name}', "
       + (f"count(*) FILTER (WHERE v_{name})" if name != "request_id_duplicates" else "count(*) - count(DISTINCT ROW(request_id))")
       + f", {str(discards).lower()} FROM tagged_d"
       for i, (name, discards) in enumerate(sr.RULE_NAMES)]) + ")", gold=False)
