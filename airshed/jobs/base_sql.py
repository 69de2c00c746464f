"""Reference SQL (DuckDB dialect) for the shared inputs of the queries.

Each query module composes its reference SQL from these common table
expressions. The raw tables are registered as views under their own names.
The SQL states the same rules as the DataFrame code in plain SQL, so tests
can compare the two results row for row.
"""

from __future__ import annotations

# Surrounding white space of number texts: space, tab, line feed, carriage
# return, form feed and vertical tab.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _trimmed(x: str) -> str:
    return f"trim({x}, {_WS})"


def number_sql(x: str) -> str:
    t = _trimmed(x)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
        f"AND isfinite({v}) THEN {v} END)"
    )


def date_sql(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(TRY_STRPTIME({x}, '%d-%m-%Y') AS DATE) "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(TRY_STRPTIME({x}, '%Y-%m-%d') AS DATE) END)"
    )


def integer_sql(x: str) -> str:
    t = _trimmed(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS BIGINT) END)"


def decimal_sql(x: str) -> str:
    t = _trimmed(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,4)) END)"


def trunc_sql(x: str) -> str:
    return f"TRY_CAST(trunc({x}) AS BIGINT)"


TYPED_HISTORY_CTE = f"""
typed_history AS (
  SELECT {date_sql('date')} AS date, station_code, {number_sql('value')} AS value FROM pm25_sheet
)"""

PARSED_PAYLOADS_CTE = """
classified AS (
  SELECT *,
    CASE WHEN body IS NULL THEN 'no_response'
         WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
         WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
         ELSE 'accepted' END AS outcome
  FROM station_payloads
),
parsed_payloads AS (
  SELECT fetch_id, requested_id, fetched_at, landed_at, http_status, error, outcome,
    CASE WHEN outcome = 'accepted' THEN json_extract_string(body, '$.stationID') END AS station_code,
    CASE WHEN outcome = 'accepted' THEN json_extract_string(body, '$.AQILast.date') END AS date_text,
    CASE WHEN outcome = 'accepted' THEN json_extract_string(body, '$.AQILast.PM25.aqi') END AS aqi_text,
    CASE WHEN outcome = 'accepted' THEN json_extract_string(body, '$.areaEN') END AS area,
    CASE WHEN outcome = 'accepted' THEN json_extract_string(body, '$.lat') END AS lat_text,
    CASE WHEN outcome = 'accepted' THEN json_extract_string(body, '$.long') END AS long_text
  FROM classified
),
live AS (
  SELECT fetch_id, fetched_at, """ + date_sql("date_text") + """ AS date, station_code, """ + number_sql("aqi_text") + """ AS value
  FROM parsed_payloads WHERE outcome = 'accepted'
)"""


def _agreed(c: str) -> str:
    return f"CASE WHEN count({c}) = count(*) AND min({c}) = max({c}) THEN min({c}) END AS {c}"


PROVINCES_CTE = f"""
province_rows AS (
  SELECT {integer_sql('province_id')} AS province_id, province_name, {integer_sql('region_id')} AS region_id FROM province_sheet
),
provinces AS (
  SELECT province_id, {_agreed('province_name')}, {_agreed('region_id')}
  FROM province_rows WHERE province_id IS NOT NULL GROUP BY province_id
)"""

LEVELS_CTE = f"""
levels AS (
  SELECT {integer_sql('"Level"')} AS level, {integer_sql('"Min"')} AS min, {integer_sql('"Max"')} AS max, description FROM level_sheet
),
usable_levels AS (
  SELECT * FROM levels WHERE min IS NOT NULL AND max IS NOT NULL AND min <= max
)"""

BURNED_CTE = f"""
burned AS (
  SELECT {integer_sql('year')} AS year, {integer_sql('province_id')} AS province_id, {decimal_sql('burned_area')} AS burned_area
  FROM burned_area_sheet
),
burned_dated AS (
  SELECT year, province_id, burned_area,
    CAST(CASE WHEN year > 2500 THEN year - 543 ELSE year END AS VARCHAR) || '-1-1' AS date_string,
    make_date(CAST(CASE WHEN year > 2500 THEN year - 543 ELSE year END AS INTEGER), 1, 1) AS date
  FROM burned
)"""

FACTORIES_CTE = f"""
factories AS (
  SELECT {integer_sql('factory_type_id')} AS factory_type_id, {integer_sql('province_id')} AS province_id,
    {decimal_sql('province_factory_area')} AS province_factory_area
  FROM factory_area_sheet
),
factory_type_rows AS (
  SELECT {integer_sql('factory_type_id')} AS factory_type_id, factory_type_name FROM factory_type_sheet
),
factory_types AS (
  SELECT factory_type_id, {_agreed('factory_type_name')} FROM factory_type_rows WHERE factory_type_id IS NOT NULL GROUP BY factory_type_id
)"""

# The province name of an address piece ``raw_province``.
PROVINCE_TEXT_SQL = (
    "replace(replace(replace(replace(raw_province, ' Province', ''), 'Chang Wat ', ''), "
    "'Samut Prakan' || chr(160), 'Samut Prakan'), 'Chon Buri', 'Chon buri')"
)

STATIONS_CTE = f"""
latest_answers AS (
  SELECT station_code, area AS station_address, lat_text, long_text FROM (
    SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM parsed_payloads WHERE outcome = 'accepted' AND station_code IS NOT NULL
  ) WHERE rn = 1
),
split_addresses AS (
  SELECT station_code, station_address, lat_text, long_text,
    CAST(len(string_split(station_address, ', ')) AS INTEGER) AS token_count,
    CASE WHEN len(string_split(station_address, ', ')) >= 3
         THEN string_split(station_address, ', ')[1] || ', ' || string_split(station_address, ', ')[2] END AS station_name,
    CASE WHEN len(string_split(station_address, ', ')) >= 3
         THEN rtrim(string_split(station_address, ', ')[3], ' ') END AS raw_province
  FROM latest_answers
),
split_clean AS (
  SELECT *, {PROVINCE_TEXT_SQL} AS province_text FROM split_addresses
),
province_names AS (
  SELECT province_name, min(province_id) AS province_id FROM province_rows
  WHERE province_name IS NOT NULL AND province_id IS NOT NULL GROUP BY province_name
),
resolved AS (
  SELECT s.*, n.province_id FROM split_clean s LEFT JOIN province_names n ON s.province_text = n.province_name
),
station_dimension AS (
  SELECT station_code, station_name, station_address, {number_sql('lat_text')} AS lat, {number_sql('long_text')} AS long, province_id
  FROM resolved WHERE province_id IS NOT NULL
),
station_rejects AS (
  SELECT station_code, station_address,
    CASE WHEN station_address IS NULL OR token_count < 3 THEN NULL ELSE province_text END AS province_text,
    CASE WHEN station_address IS NULL OR token_count < 3 THEN 'short_address' ELSE 'unknown_province' END AS reason
  FROM resolved WHERE province_id IS NULL
),
stations AS (
  SELECT station_code, station_name, station_address, lat, long, province_id FROM station_dimension
  UNION ALL
  SELECT t.station_code, t.station_name, t.station_address, t.lat, t.long, t.province_id FROM stored_stations t
  WHERE t.station_code IS NULL OR t.station_code NOT IN (SELECT station_code FROM station_dimension)
)"""

READINGS_CTE = """
sources AS (
  SELECT date, station_code, value, 0 AS r FROM live
  UNION ALL SELECT date, station_code, value, 1 FROM typed_history
  UNION ALL SELECT date, station_code, value, 2 FROM stored_readings
),
merged AS (
  SELECT date, station_code, min(r) AS best,
    max(value) FILTER (WHERE r = 0) AS v0, max(value) FILTER (WHERE r = 1) AS v1, max(value) FILTER (WHERE r = 2) AS v2
  FROM sources WHERE date IS NOT NULL AND station_code IS NOT NULL GROUP BY date, station_code
),
readings AS (
  SELECT date, station_code, CASE best WHEN 0 THEN v0 WHEN 1 THEN v1 ELSE v2 END AS value FROM merged
)"""

PLACED_CTE = """
placed AS (
  SELECT r.station_code, s.province_id, r.date, r.value, p.region_id
  FROM readings r
  LEFT JOIN (SELECT * FROM stations WHERE station_code IS NOT NULL) s ON r.station_code = s.station_code
  LEFT JOIN (SELECT * FROM provinces WHERE province_id IS NOT NULL) p ON s.province_id = p.province_id
)"""

ENRICHED_CTE = f"""
enriched AS (
  SELECT p.station_code, p.province_id, p.date, p.value, l.level, p.region_id
  FROM placed p LEFT JOIN usable_levels l ON {trunc_sql('p.value')} BETWEEN l.min AND l.max
)"""

# Everything above, in dependency order.
BASE_SQL = "WITH " + ",".join(
    [
        TYPED_HISTORY_CTE,
        PARSED_PAYLOADS_CTE,
        PROVINCES_CTE,
        LEVELS_CTE,
        BURNED_CTE,
        FACTORIES_CTE,
        STATIONS_CTE,
        READINGS_CTE,
        PLACED_CTE,
        ENRICHED_CTE,
    ]
) + "\n"
