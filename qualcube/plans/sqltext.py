"""Building blocks for the reference SQL (DuckDB dialect) that tests compare jobs with."""

from __future__ import annotations

from qualcube.functions.text import NULL_WORDS, WHITESPACE

# The white-space characters as a SQL string expression.
WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
NULL_WORDS_SQL = "(" + ", ".join("'" + w + "'" for w in NULL_WORDS) + ")"


def strip(v: str) -> str:
    return f"trim({v}, {WS_SQL})"


def missing(v: str) -> str:
    return f"({v} IS NULL OR {strip(v)} IN {NULL_WORDS_SQL})"


def iso_ok(v: str) -> str:
    """SQL twin of the timestamp test: the ISO shape with a real date and time."""
    shape = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?"
             r"(Z|[+-][0-9]{2}:[0-9]{2})?$")
    local = f"replace(regexp_replace({v}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', ''), 'T', ' ')"
    return f"(regexp_full_match({v}, '{shape}') AND TRY_CAST({local} AS TIMESTAMP) IS NOT NULL)"


def iso_local(v: str) -> str:
    local = f"replace(regexp_replace({v}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', ''), 'T', ' ')"
    return f"CASE WHEN {iso_ok(v)} THEN TRY_CAST({local} AS TIMESTAMP) END"


# --- the Silver and Gold layers as common table expressions ---------------------------------

def _ws_class() -> str:
    return "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE)


EMAIL_RE2 = f"^[^@{_ws_class()}]+@[^@{_ws_class()}]+\\.[^@{_ws_class()}]+$"
DECIMAL_RE2 = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nw(v: str) -> str:
    return f"CASE WHEN {v} IN {NULL_WORDS_SQL} THEN NULL ELSE {v} END"


def num(v: str) -> str:
    x = f"CASE WHEN regexp_full_match({v}, '{DECIMAL_RE2}') THEN TRY_CAST({v} AS DOUBLE) END"
    return f"CASE WHEN isfinite({x}) THEN {x} END"


def digits(v: str) -> str:
    return f"regexp_replace(coalesce({v}, ''), '[^\\p{{Nd}}]', '', 'g')"


def silver_ctes(id_pattern: str = r"^REQ-[0-9]{11}$", requests: str = "service_requests", offices: str = "offices") -> str:
    """CTEs ``silver_offices``, ``tagged`` (pass one with rule flags), ``silver_state`` and
    ``silver`` (the 21 Silver columns)."""
    from qualcube.plans import service_requests as sr

    cols = sr.REQUEST_COLUMNS
    cats = sr.CATEGORICALS
    text = []
    for c in cols:
        v = nw(c)
        if c in cats:
            v = f"lower({v})"
        if c == "status":
            v = f"CASE WHEN {v} = 'cerrrado' THEN 'cerrado' ELSE {v} END"
        text.append(f"{v} AS {c}")
    box = sr.CLEANING_BOX
    allowed_status = ", ".join(f"'{s}'" for s in sr.ALLOWED_STATUS)
    allowed_channel = ", ".join(f"'{s}'" for s in sr.ALLOWED_CHANNEL)
    comp = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in cols)
    pass_two = ", ".join(nw(c) + f" AS {c}" if c in cats else
                         ("CASE WHEN h2 >= 0 THEN h2 END AS resolution_hours" if c == "resolution_hours" else c)
                         for c in cols)
    return f"""
off_s AS (SELECT row_number() OVER () AS _pos, {', '.join(strip(c) + ' AS ' + c for c in sr.OFFICE_COLUMNS)} FROM {offices}),
off_n AS (SELECT _pos, {', '.join(nw(c) + ' AS ' + c for c in sr.OFFICE_COLUMNS)} FROM off_s),
off_c AS (SELECT _pos, office_id, office_name,
            CASE WHEN lower(categoria_principal) = 'desconocida' THEN 'otra' ELSE lower(categoria_principal) END AS categoria_principal,
            CASE WHEN length({digits('telefono_contacto')}) >= 7 THEN {digits('telefono_contacto')} END AS telefono_contacto,
            CASE WHEN regexp_full_match(email_contacto, '{EMAIL_RE2}') THEN email_contacto END AS email_contacto
          FROM off_n),
silver_offices AS (SELECT office_id, office_name, categoria_principal, telefono_contacto, email_contacto FROM (
            SELECT *, row_number() OVER (PARTITION BY office_id ORDER BY _pos) AS _rn FROM off_c) WHERE _rn = 1),
req_s AS (SELECT {', '.join(strip(nw(c)) + ' AS ' + c for c in cols)}, source_file, line_no, ingested_at FROM {requests}),
req_t AS (SELECT {', '.join(text)}, source_file, line_no, ingested_at FROM req_s),
req_ts AS (SELECT *, {iso_local('created_at')} AS _cts, {iso_local('closed_at')} AS _clts, {num('resolution_hours')} AS _h0 FROM req_t),
req_p AS (SELECT request_id, citizen_id,
            CASE WHEN office_id IN (SELECT office_id FROM silver_offices WHERE office_id IS NOT NULL) THEN office_id END AS office_id,
            channel, request_type, category, subcategory, CAST(_cts AS DATE) AS created_at, CAST(_clts AS DATE) AS closed_at,
            status, priority,
            CASE WHEN {num('satisfaction_rating')} BETWEEN 1 AND 5 THEN {num('satisfaction_rating')} END AS satisfaction_rating,
            CASE WHEN _h1 >= 0 THEN _h1 END AS resolution_hours,
            {num('cost_soles')} AS cost_soles, department, province, district,
            CASE WHEN {num('latitude')} BETWEEN {box[0]} AND {box[1]} THEN {num('latitude')} END AS latitude,
            CASE WHEN {num('longitude')} BETWEEN {box[2]} AND {box[3]} THEN {num('longitude')} END AS longitude,
            CASE WHEN regexp_full_match(contact_email, '{EMAIL_RE2}') THEN contact_email END AS contact_email,
            CASE WHEN length({digits('contact_phone')}) = 9 THEN {digits('contact_phone')} END AS contact_phone,
            source_file, line_no, ingested_at,
            coalesce(category, 'nan') IN (SELECT lower(categoria_principal) FROM silver_offices WHERE categoria_principal IS NOT NULL) AS _cat_known
          FROM (SELECT *, CASE WHEN coalesce(_clts < _cts, false) THEN NULL
                               ELSE coalesce(_h0, (epoch_us(_clts) - epoch_us(_cts)) / 3.6e9) END AS _h1 FROM req_ts)),
tagged AS (SELECT *,
    request_id IS NULL AS v_request_id_not_null,
    coalesce(request_id IS NOT NULL AND NOT regexp_full_match(request_id, '{id_pattern}'), false) AS v_request_id_pattern,
    coalesce(status IS NOT NULL AND status NOT IN ({allowed_status}), false) AS v_status_allowed,
    coalesce(channel IS NOT NULL AND channel NOT IN ({allowed_channel}), false) AS v_channel_allowed,
    coalesce(satisfaction_rating IS NOT NULL AND NOT satisfaction_rating BETWEEN 1 AND 5, false) AS v_satisfaction_rating_range,
    coalesce(latitude IS NOT NULL AND NOT latitude BETWEEN -90 AND 90, false) AS v_latitude_range,
    coalesce(longitude IS NOT NULL AND NOT longitude BETWEEN -180 AND 180, false) AS v_longitude_range,
    coalesce(status = 'cerrado' AND closed_at < created_at, false) AS v_closed_after_created,
    coalesce(abs(24.0 * date_diff('day', created_at, closed_at) - resolution_hours) > 24.0, false) AS v_resolution_hours_coherent,
    NOT _cat_known AS v_category_in_oficinas,
    coalesce(contact_email IS NOT NULL AND NOT regexp_full_match(contact_email, '{EMAIL_RE2}'), false) AS v_email_format,
    coalesce(contact_phone IS NOT NULL AND length({digits('contact_phone')}) <> 9, false) AS v_phone_format,
    (request_id IS NULL OR office_id IS NULL OR created_at IS NULL OR status IS NULL OR category IS NULL) AS v_required_fields
  FROM req_p),
tagged_d AS (SELECT *, (v_request_id_not_null OR v_request_id_pattern OR v_status_allowed OR v_channel_allowed
    OR v_satisfaction_rating_range OR v_latitude_range OR v_longitude_range OR v_closed_after_created
    OR v_category_in_oficinas OR v_email_format OR v_phone_format OR v_required_fields) AS _discard FROM tagged),
pass2 AS (SELECT {pass_two}, source_file, line_no, ingested_at FROM (
    SELECT *, CASE WHEN coalesce(closed_at < created_at, false) THEN NULL
                   ELSE coalesce(resolution_hours, 24.0 * date_diff('day', created_at, closed_at)) END AS h2
    FROM tagged_d WHERE NOT _discard)),
silver_state AS (SELECT * EXCLUDE (_rn, _comp) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC NULLS LAST, _comp DESC,
           ingested_at DESC, source_file DESC, line_no DESC) AS _rn
    FROM (SELECT *, {comp} AS _comp FROM pass2)) WHERE _rn = 1),
silver AS (SELECT {', '.join(cols)} FROM silver_state)"""


def gold_ctes() -> str:
    """CTEs ``gold_rows`` (R) and ``gold_cube`` over the Silver CTEs."""
    from qualcube.plans import service_requests as sr

    norm = []
    for c in sr.GOLD_NORMALIZED:
        v = f"lower({strip('s.' + c)})"
        v = f"CASE WHEN {v} IS NULL OR {v} IN ('', 'nan', 'none') THEN 'desconocido' ELSE {v} END"
        if c == "status":
            v = f"CASE WHEN {v} = 'cerrrado' THEN 'cerrado' ELSE {v} END"
        norm.append(f"{v} AS {c}")
    other = [c for c in sr.REQUEST_COLUMNS if c not in sr.GOLD_NORMALIZED
             and c not in ("resolution_hours", "satisfaction_rating", "cost_soles")]
    dims = ", ".join(sr.GOLD_DIMENSIONS)
    measures = """count(request_id) AS total_requests,
        count(*) FILTER (WHERE status = 'cerrado') AS closed_requests,
        count(*) FILTER (WHERE status IN ('abierto', 'en_proceso')) AS open_requests,
        count(*) FILTER (WHERE resolution_hours > 72) AS sla_breach_count,
        count(*) FILTER (WHERE status = 'cerrado' AND resolution_hours <= 72) AS closed_within_sla_count,
        avg(resolution_hours) AS avg_resolution_hours,
        quantile_cont(resolution_hours, 0.5) AS median_resolution_hours,
        quantile_cont(resolution_hours, 0.9) AS p90_resolution_hours,
        avg(satisfaction_rating) AS avg_satisfaction,
        count(*) FILTER (WHERE satisfaction_rating >= 4) AS high_satisfaction_count,
        coalesce(sum(cost_soles), 0.0) AS total_cost_soles,
        avg(cost_soles) AS avg_cost_soles,
        count(*) FILTER (WHERE priority IN ('alta', 'critica')) AS high_priority_count"""
    rates = """closed_requests / nullif(total_requests, 0) AS closure_rate,
        sla_breach_count / nullif(total_requests, 0) AS sla_breach_rate,
        closed_within_sla_count / nullif(closed_requests, 0) AS closed_within_sla_rate,
        high_satisfaction_count / nullif(total_requests, 0) AS high_satisfaction_rate,
        high_priority_count / nullif(total_requests, 0) AS high_priority_rate"""
    agg_cols = ", ".join(c for c in (
        "total_requests", "closed_requests", "open_requests", "sla_breach_count", "closed_within_sla_count",
        "avg_resolution_hours", "median_resolution_hours", "p90_resolution_hours", "avg_satisfaction",
        "high_satisfaction_count", "total_cost_soles", "avg_cost_soles", "high_priority_count"))
    return f"""
gold_rows AS (SELECT {', '.join('s.' + c for c in other)}, {', '.join(norm)},
    CASE WHEN s.resolution_hours >= 0 THEN s.resolution_hours END AS resolution_hours,
    CASE WHEN s.satisfaction_rating BETWEEN 1 AND 5 THEN s.satisfaction_rating END AS satisfaction_rating,
    abs(s.cost_soles) AS cost_soles,
    o.office_name, o.categoria_principal, o.telefono_contacto, o.email_contacto
  FROM silver s LEFT JOIN silver_offices o ON s.office_id = o.office_id),
gold_m AS (SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
    CAST(date_trunc('month', created_at) AS DATE) AS month_start, {dims}, {measures}
  FROM gold_rows WHERE created_at IS NOT NULL GROUP BY ALL),
gold_l AS (SELECT 0 AS year, 0 AS month, CAST(NULL AS DATE) AS month_start, {dims}, {measures}
  FROM gold_rows GROUP BY {dims}),
gold_cube AS (
  SELECT year, month, month_start, {dims}, {agg_cols}, {rates}, 0 AS is_lifetime FROM gold_m
  UNION ALL
  SELECT year, month, month_start, {dims}, {agg_cols}, {rates}, 1 AS is_lifetime FROM gold_l)"""


def with_layers(select: str, gold: bool = True) -> str:
    return "WITH " + silver_ctes() + ("," + gold_ctes() if gold else "") + "\n" + select
