"""DuckDB subqueries shared by the ``*_SQL`` statements. Timestamps are timezone-naive UTC."""


def number(column: str) -> str:
    """Return SQL that casts a string column to a double, or null if it is invalid."""
    trimmed = rf"regexp_replace({column}, '^[\s\v]+|[\s\v]+$', '', 'g')"
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
            THEN try_cast(rtrim({trimmed}, 'dDfF') AS DOUBLE)
        WHEN regexp_full_match({trimmed}, 'NaN|(?i:[+-]?inf(inity)?)') THEN try_cast({trimmed} AS DOUBLE) END"""


def integer(column: str, sql_type: str) -> str:
    """Return SQL that casts a string column to an integer type, or null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({column}, '\s*[+-]?\d+\s*') THEN try_cast({column} AS {sql_type}) END"


def _parse_time(pattern: str, time_format: str) -> str:
    return f"CASE WHEN regexp_full_match(datetime, '{pattern}') THEN try_strptime(datetime, '{time_format}') END"


def minutes_between(start: str, end: str) -> str:
    """Return SQL for the minutes between two timestamps, each floored to whole seconds."""
    return f"(floor(epoch({end})) - floor(epoch({start}))) / 60"


def gap_over(window_spec: str) -> str:
    """Return SQL for the minutes since the previous ``ts`` in a window, or 0 for its first row."""
    return f"coalesce({minutes_between(f'lag(ts) OVER ({window_spec})', 'ts')}, 0)"


def nearest_centres(relation: str, model_name: str) -> str:
    """Return SQL that adds the nearest centroid (``label``, ``cx``, ``cy``) and its squared distance ``d2``."""
    return f"""(
        SELECT r.*, n.label, n.cx, n.cy, n.d2 FROM {relation} r LEFT JOIN (
            SELECT p.*, label, centroid[1] AS cx, centroid[2] AS cy,
                   (longitude - cx) * (longitude - cx) + (latitude - cy) * (latitude - cy) AS d2
            FROM (SELECT DISTINCT longitude, latitude FROM {relation} WHERE {HAS_POSITION}) p
            JOIN saved_centroids ON model = '{model_name}'
            QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY d2, label) = 1
        ) n USING (longitude, latitude))"""


def network_outputs(relation: str) -> str:
    """Return SQL for a neural network forward pass that adds ``outputs``, ``prediction`` and ``probability``.

    ``relation`` must have the features ``x1`` to ``x3``, plus ``layers`` and ``weights``.
    """
    return f"""(
        SELECT *, (list_position(outputs, list_max(outputs)) - 1)::DOUBLE AS prediction,
               1 / list_sum([exp(o - list_max(outputs)) FOR o IN outputs]) AS probability
        FROM (
            SELECT *, [list_sum([hidden[j + 1] * weights[4 * h + j * k + o] FOR j IN range(h)])
                       + weights[4 * h + h * k + o] FOR o IN range(1, k + 1)] AS outputs
            FROM (
                SELECT *, [1 / (1 + exp(-(x1 * weights[j] + x2 * weights[h + j] + x3 * weights[2 * h + j]
                                          + weights[3 * h + j]))) FOR j IN range(1, h + 1)] AS hidden
                FROM (SELECT *, layers[2] AS h, layers[3] AS k FROM {relation}))))"""


def cleaned(relation: str, ts_expr: str) -> str:
    """Return SQL that casts raw columns, parses ``ts`` with ``ts_expr`` and drops invalid rows."""
    return f"""(
        SELECT * FROM (
            SELECT * REPLACE ({number("duration")} AS duration, {number("latitude")} AS latitude,
                              {number("longitude")} AS longitude), {ts_expr} AS ts
            FROM {relation})
        WHERE ts IS NOT NULL AND state <> '' AND shape <> '' AND duration <> 0 AND latitude <> 0
          AND NOT (isnan(duration) OR isnan(latitude) OR isnan(longitude)))"""


def clean_with_gaps(ts_expr: str) -> str:
    """Return SQL that cleans the raw observations, parsing ``ts`` with ``ts_expr``, and adds ``gap_minutes``."""
    return f"""(
        SELECT id, ts, state, shape, duration, latitude, longitude,
               {gap_over("ORDER BY ts, id, state, shape, duration, latitude, longitude")} AS gap_minutes
        FROM {cleaned("raw_observations", ts_expr)})"""


def runs(relation: str, partition_key: str, max_gap_minutes: int) -> str:
    """Return SQL that sessionizes rows per key, incrementing ``run`` after each gap over ``max_gap_minutes``."""
    return f"""(
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {partition_key} ORDER BY ts) AS run
        FROM (SELECT *, ts > lag(ts) OVER (PARTITION BY {partition_key} ORDER BY ts) + INTERVAL {max_gap_minutes} MINUTE AS opens
              FROM {relation}))"""


HAS_POSITION = "isfinite(longitude) AND isfinite(latitude)"
IN_COORDINATE_BOUNDS = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"

REPORT_TIME = _parse_time(r"\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d", "%m/%d/%Y %H:%M")
ROLLED_OVER_TIME = r"""CASE WHEN regexp_full_match(datetime, '\d\d?/\d\d?/\d{4} \d\d?:\d\d') THEN
    [make_date(f[3], 1, 1) + to_months(f[1] - 1) + to_days(f[2] - 1) + to_minutes(60 * f[4] + f[5])
     FOR f IN [regexp_split_to_array(datetime, '[/ :]')::INTEGER[]]][1] END"""
_OTHER_TIMES = (
    _parse_time(r"\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d:\d\d", "%m/%d/%Y %H:%M:%S"),
    _parse_time(r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    _parse_time(r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
)
ANY_COMMON_TIME = f"coalesce({REPORT_TIME}, {', '.join(_OTHER_TIMES)})"

RAW = "(SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM raw_observations)"
TYPED = """(
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at)
    FROM typed_observations)"""
TIMED = f"(SELECT * FROM {TYPED} WHERE ts IS NOT NULL)"
POINTS = f"(SELECT * FROM {TYPED} WHERE {HAS_POSITION})"
TIMED_POINTS = f"(SELECT * FROM {POINTS} WHERE ts IS NOT NULL)"

CLEAN = f"(SELECT id, ts, state, shape, duration, latitude, longitude FROM {cleaned('raw_observations', REPORT_TIME)})"
CLEAN_WITH_GAPS = clean_with_gaps(REPORT_TIME)

LABELED = f"""(
    SELECT id, nullif(state, '') AS state, nullif(shape, '') AS shape, {number("duration")} AS duration,
           {number("latitude")} AS latitude, {number("longitude")} AS longitude,
           {number("gap_minutes")} AS gap_minutes, {integer("label", "INTEGER")} AS label
    FROM labeled_observations)"""
EXAMPLES = f"""(
    SELECT id, shape, duration, gap_minutes, label FROM {LABELED}
    WHERE shape IS NOT NULL AND isfinite(duration) AND isfinite(gap_minutes) AND label BETWEEN 0 AND 9)"""

SPLIT_LINES = """(
    SELECT line_id, file_name, f[1] AS id, f[2] AS datetime, f[3] AS state, f[4] AS shape, f[5] AS duration,
           f[6] AS latitude, f[7] AS longitude, f[8] AS note
    FROM (
        SELECT *, [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
                   FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
        FROM observation_lines
        WHERE trim(line, ' ') <> '' AND line <> 'id,datetime,state,shape,duration,latitude,longitude,note'))"""

SCORED_FEATURE_ROWS = f"""(
    SELECT row_id, prediction, probability FROM feature_rows LEFT JOIN {network_outputs('''(
        SELECT row_id, col1 AS x1, col2 AS x2, col3 AS x3, layers, weights
        FROM feature_rows JOIN saved_networks ON model = 'live'
        WHERE isfinite(col1) AND isfinite(col2) AND isfinite(col3))''')} USING (row_id))"""
