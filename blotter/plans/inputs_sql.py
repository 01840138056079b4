"""Shared input views in DuckDB SQL, defined as CTEs that the other `_sql` modules build on.

The SQL shares no code or constants with the Spark jobs. It uses naive implementations, such as comparing all pairs
of rows, and is intended for small tables only.
"""


def query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into a single statement."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def utc(column: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a date string to a timestamp, or NULL if it is invalid."""
    return rf"""CASE
        WHEN regexp_matches({column}, '(^|/)0000') THEN NULL
        WHEN regexp_full_match({column}, '\d\d/\d\d/\d{{4}} \d\d:\d\d:\d\d [AP]M')
            THEN try_strptime({column}, '%m/%d/%Y %I:%M:%S %p')
        WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_strptime({column}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"""


def iso_micros(expr: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp to epoch microseconds."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' THEN
        epoch_us(TRY_CAST(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP))
        - CASE WHEN regexp_matches({expr}, '[+-]\d\d:\d\d$')
            THEN (({expr})[-6] || '60000000')::BIGINT * (({expr})[-5:-4]::INT * 60 + ({expr})[-2:]::INT)
            ELSE 0 END END"""


def json_number(path: str) -> str:
    """Return SQL that extracts `path` from the JSON column `doc` as a double, or NULL if it is not a number."""
    is_number = f"json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN (doc ->> '{path}')::DOUBLE END"


def json_object(expr: str) -> str:
    """Return SQL that casts a string to JSON, or NULL if it is not a single JSON object."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"


def usable(cte_name: str, source: str) -> str:
    """Build a CTE that cleans the model columns of `source` and drops rows with missing or unparseable values."""
    return f"""{cte_name} AS (
        SELECT * FROM (
            SELECT * REPLACE ({parse_date_sql("date_rptd")} AS date_rptd, {parse_date_sql("date_occ")} AS date_occ,
                              TRY_CAST({PADDED_TIME} AS INT) AS time_occ),
                   TRY_CAST({PADDED_TIME}[1:2] AS INT) AS hour_occ, CASE WHEN part_1_2 = 1 THEN 0 ELSE 1 END AS label
            FROM {source})
        WHERE date_rptd NOT NULL AND date_occ NOT NULL AND time_occ NOT NULL AND area_name NOT NULL
          AND part_1_2 NOT NULL AND crm_cd_desc NOT NULL AND vict_age NOT NULL AND vict_sex NOT NULL
          AND NOT isnan(lat) AND NOT isnan(lon))"""


def reports(source: str) -> str:
    """Build the report CTEs: `decoded` has parsed fields and rejection reasons, `scorable` valid rows' features."""
    return rf"""report_fields AS (
        SELECT *, doc ->> 'crime_type' AS crime_type, doc ->> 'area_name' AS area_name, {POINT},
            CASE WHEN json_type(doc, 'victim_age') LIKE '%INT' THEN TRY_CAST(doc ->> 'victim_age' AS INT) END
                AS victim_age,
            CASE WHEN json_type(doc, 'timestamp') = 'VARCHAR' THEN {iso_micros("(doc ->> 'timestamp')")}
                 WHEN regexp_full_match(doc ->> 'timestamp', '-?\d+') THEN (doc ->> 'timestamp')::HUGEINT * 1000000
                 END AS micros
        FROM (SELECT *, {json_object("try(decode(payload))")} AS doc FROM {source})),
    decoded AS (
        SELECT *, CASE WHEN {IN_TIMESTAMP_RANGE} THEN make_timestamp(micros::BIGINT) END AS event_time,
            CASE WHEN doc IS NULL THEN 'not_object'
                 WHEN crime_type IS NULL OR area_name IS NULL OR victim_age IS NULL OR micros IS NULL
                      OR json_type(doc, 'coordinates') IS DISTINCT FROM 'OBJECT' THEN 'bad_field'
                 WHEN lat IS NULL OR lon IS NULL THEN 'no_location'
                 WHEN NOT {IN_TIMESTAMP_RANGE} THEN 'bad_time' END AS reason
        FROM report_fields),
    well_formed AS (SELECT * FROM decoded WHERE reason IS NULL OR reason IN ('no_location', 'bad_time')),
    scorable AS (SELECT *, {REPORT_FIELDS} FROM decoded WHERE reason IS NULL)"""


def serving_version_sql(
    model_name: str = "severity_full", stage: str = "Production"
) -> str:
    """Return a subquery that selects the latest registered version of a model in the given stage."""
    return f"""(SELECT * FROM model_versions WHERE model_name = '{model_name}' AND stage = '{stage}'
                ORDER BY version_no DESC LIMIT 1)"""


def forward_pass(models: str, features_sql: str) -> str:
    """Build the `outputs` CTE, scoring each `(version_id, id, x)` in `features_sql` with a per-unit forward pass."""
    return f"""units AS (
        SELECT version_id, depth, generate_subscripts(layer.bias, 1) AS unit, unnest(layer.weights) AS weights,
            unnest(layer.bias) AS bias, unnest(layer.gamma) AS gamma, unnest(layer.beta) AS beta,
            unnest(layer.moving_mean) AS moving_mean, unnest(layer.moving_var) AS moving_var
        FROM (SELECT version_id, generate_subscripts(layers, 1) AS depth, unnest(layers) AS layer FROM {models})),
    signals AS (
        SELECT version_id, id, 0 AS depth, false AS done, x FROM ({features_sql})
        UNION ALL
        SELECT version_id, id, depth, gamma IS NULL, list(CASE WHEN gamma IS NULL THEN 1 / (1 + exp(-z))
            ELSE gamma * (greatest(z, 0) - moving_mean) / sqrt(moving_var + 0.001) + beta END ORDER BY unit)
        FROM (SELECT units.* EXCLUDE (weights), id, list_dot_product(weights, x) + bias AS z
              FROM signals JOIN units ON units.version_id = signals.version_id AND units.depth = signals.depth + 1)
        GROUP BY version_id, id, depth, gamma IS NULL),
    outputs AS (SELECT version_id, id, x[1] AS score FROM signals WHERE done)"""


def scored(source: str, key: str, models: str = serving_version_sql()) -> str:
    """Build the `scored` CTE: each feature row of `source`, once per model, with model metadata and `score`."""
    features_sql = f"""
        SELECT version_id, {key} AS id, list((CASE slot.field
            WHEN 'date_rptd' THEN epoch(date_rptd) WHEN 'date_occ' THEN epoch(date_occ)
            WHEN 'vict_age' THEN vict_age WHEN 'time_occ' THEN time_occ WHEN 'hour_occ' THEN hour_occ
            WHEN 'lat' THEN lat WHEN 'lon' THEN lon
            WHEN 'crm_cd_desc' THEN (crm_cd_desc = slot.category)::INT
            WHEN 'area_name' THEN (area_name = slot.category)::INT
            WHEN 'vict_sex' THEN (vict_sex IS NOT DISTINCT FROM slot.category)::INT
            END - slot.low) / (slot.high - slot.low) ORDER BY slot_no) AS x
        FROM {source},
            (SELECT version_id, generate_subscripts(inputs, 1) AS slot_no, unnest(inputs) AS slot FROM {models})
        GROUP BY ALL"""
    return f"""{forward_pass(models, features_sql)},
    scored AS (
        SELECT {source}.*, model_name, version_no, stage, score
        FROM {source} JOIN outputs ON id = {key} JOIN model_versions USING (version_id))"""


def roc_auc_ctes(source: str, group_keys: str, rank_expr: str = "score") -> str:
    """Build the `pairs` CTE: per group, the pairwise ROC AUC (`area`) and share of `tied` positive/negative pairs."""
    join_condition = " AND ".join(
        f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in group_keys.split(", ")
    )
    return f"""ranks AS (SELECT {group_keys}, label, {rank_expr} AS rank, count(*) AS n FROM {source} GROUP BY ALL),
    pairs AS (
        SELECT {", ".join(f"a.{key}" for key in group_keys.split(", "))},
            sum(a.n * b.n * ((a.rank > b.rank)::INT + (a.rank >= b.rank)::INT)) / sum(2 * a.n * b.n) AS area,
            sum(a.n * b.n * (a.rank = b.rank)::INT) / sum(a.n * b.n) AS tied
        FROM ranks a JOIN ranks b ON {join_condition} AND a.label = 1 AND b.label = 0 GROUP BY ALL)"""


PADDED_TIME = "lpad(time_occ::VARCHAR, 4, '0')"
POINT = f"{json_number('$.coordinates.lat')} AS lat, {json_number('$.coordinates.lon')} AS lon"
HAS_VALID_COORDINATES = "coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0), false)"
IN_TIMESTAMP_RANGE = "(micros BETWEEN 0 AND 253402300799999999)"
IS_HIGH_SEVERITY = "(1 - severity >= 2 / 3)"
CLIPPED_SCORE = "least(greatest(score, 1e-7), 0.9999999e0)"
LOSS = f"-ln(CASE WHEN label = 1 THEN {CLIPPED_SCORE} ELSE 1 - {CLIPPED_SCORE} END)"
ACCURACY = "coalesce(avg(((score > 0.5)::INT = label)::INT), 0)"
PRECISION = "coalesce(avg(label) FILTER (score > 0.5), 0)"
RECALL = "coalesce(avg((score > 0.5)::INT) FILTER (label = 1), 0)"

REPORT_FIELDS = """
    event_time::DATE::TIMESTAMP AS date_rptd, event_time::DATE::TIMESTAMP AS date_occ, victim_age AS vict_age,
    hour(event_time) * 100 + minute(event_time) AS time_occ, hour(event_time) AS hour_occ,
    crime_type AS crm_cd_desc, NULL::VARCHAR AS vict_sex"""

USABLE_INCIDENTS = usable("usable", "incidents")

REPORTS = reports("report_messages")

RECORDS = r"""split_lines AS (
        SELECT *, list_transform(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda cell:
            nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')) AS cells
        FROM export_lines WHERE NOT regexp_full_match(line_text, ' *') AND line_text NOT LIKE 'Record No,%'),
    records AS (
        SELECT * EXCLUDE (ints, doubles), cells[1] AS record_no, cells[2] AS date_rptd, cells[3] AS date_occ,
            ints[4] AS time_occ, cells[5] AS area_name, ints[6] AS part_1_2, cells[7] AS crm_cd_desc,
            ints[8] AS vict_age, cells[9] AS vict_sex, doubles[12] AS lat, doubles[13] AS lon
        FROM (SELECT *,
            list_transform(cells, lambda cell: TRY_CAST(regexp_extract(cell, '^[+-]?\d+$') AS INT)) AS ints,
            list_transform(cells, lambda cell: TRY_CAST(regexp_extract(cell, '^[+-]?\d+(\.\d+)?$') AS DOUBLE))
                AS doubles
            FROM split_lines))"""

USABLE_RECORDS = f"{RECORDS}, {usable('usable_records', 'records')}"

PREDICTIONS = rf"""predictions AS (
        SELECT *, make_timestamp(micros::BIGINT) AS event_time FROM (
            SELECT *, doc ->> 'crime_type' AS crime_type, {POINT}, {json_number("$.severity")} AS severity,
                TRY_CAST(regexp_extract(doc ->> 'timestamp', '^\d+(\.\d{{1,6}})?$') AS DECIMAL(30, 6)) * 1000000
                    AS micros
            FROM (SELECT *, {json_object("try(decode(payload))")} AS doc FROM prediction_messages))
        WHERE severity BETWEEN 0 AND 1 AND json_type(doc, 'crime_type') = 'VARCHAR'
          AND json_type(doc, 'timestamp') = 'VARCHAR' AND {IN_TIMESTAMP_RANGE})"""

PARTNERS = f"""partners AS (
        SELECT *, make_timestamp(micros::BIGINT) AS event_time FROM (
            SELECT DISTINCT report_id, crime_type, coordinates.lat AS lat, coordinates.lon AS lon, area_name,
                victim_age, timestamp_ms::HUGEINT * 1000 AS micros
            FROM partner_reports)
        WHERE {IN_TIMESTAMP_RANGE}),
    located_partners AS (SELECT *, {REPORT_FIELDS} FROM partners WHERE isfinite(lat) AND isfinite(lon))"""

INTAKE = rf"""requests AS (
        SELECT *, TRY_CAST(regexp_extract(doc ->> 'victim_age', '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS age
        FROM (SELECT DISTINCT *, {json_object("body")} AS doc FROM intake_requests)),
    valid AS (
        SELECT * FROM requests
        WHERE json_type(doc, 'crime_type') = 'VARCHAR' AND json_type(doc, 'timestamp') = 'VARCHAR'
          AND json_type(doc, 'area_name') = 'VARCHAR' AND json_type(doc, 'coordinates') = 'OBJECT' AND age NOT NULL),
    intake_messages AS (
        SELECT request_id, encode(json_object('crime_type', doc -> 'crime_type', 'coordinates', doc -> 'coordinates',
            'timestamp', doc -> 'timestamp', 'area_name', doc -> 'area_name', 'victim_age', age)::VARCHAR) AS payload
        FROM valid)"""
