"""DuckDB SQL reference queries for `features`."""

from blotter.plans.inputs_sql import REPORTS, USABLE_INCIDENTS, USABLE_RECORDS, query

_NUMBERS = {
    "date_rptd": "epoch(date_rptd)",
    "date_occ": "epoch(date_occ)",
    "vict_age": "vict_age::DOUBLE",
    "time_occ": "time_occ::DOUBLE",
    "hour_occ": "hour_occ::DOUBLE",
    "lat": "lat",
    "lon": "lon",
}
_WIDTH = "(SELECT 7 + count(*) FROM slots)::INT AS width"


def _feature_state_ctes(source: str, drop_last: bool = True) -> str:
    return f"""vocabulary AS (
        SELECT field_name, category, count(*) AS n_rows,
            (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, category) - 1)::INT
                AS category_index,
            row_number() OVER (PARTITION BY field_name ORDER BY count(*), category DESC) = 1 AS is_dropped
        FROM (SELECT unnest(['crm_cd_desc', 'area_name', 'vict_sex']) AS field_name,
                     unnest([crm_cd_desc, area_name, vict_sex]) AS category FROM {source})
        GROUP BY field_name, category),
    slots AS (
        SELECT field_name, category, (6 + row_number() OVER (ORDER BY
            list_position(['crm_cd_desc', 'area_name', 'vict_sex'], field_name), category_index))::INT AS slot
        FROM vocabulary WHERE NOT (is_dropped AND {drop_last}))"""


def _scaled_numbers(source: str) -> str:
    def min_max_scale(expr: str) -> str:
        min_sql = f"(SELECT min({expr}) FROM {source})"
        max_sql = f"(SELECT max({expr}) FROM {source})"
        return f"CASE WHEN {min_sql} = {max_sql} THEN 0.5 ELSE ({expr} - {min_sql}) / ({max_sql} - {min_sql}) END"

    return ", ".join(
        f"{min_max_scale(expr)} AS scaled_{name}" for name, expr in _NUMBERS.items()
    )


def _slot(field: str) -> str:
    return (
        f"(SELECT slot FROM slots WHERE field_name = '{field}' AND category = {field})"
    )


_ENTRIES = f"""entries AS (
        SELECT incident_id, label, unnest(range(7))::INT AS slot, unnest({list(_NUMBERS)}) AS field_name,
            NULL::VARCHAR AS category, unnest([{", ".join(_NUMBERS.values())}]) AS x
        FROM usable
        UNION ALL
        SELECT incident_id, label, slot, field_name, category, (category = CASE field_name
            WHEN 'crm_cd_desc' THEN crm_cd_desc WHEN 'area_name' THEN area_name ELSE vict_sex END)::DOUBLE
        FROM usable, slots)"""

_SCALED = """scaled AS (
        SELECT *, CASE WHEN min_value = max_value THEN 0.5 ELSE (x - min_value) / (max_value - min_value) END AS y
        FROM entries
            JOIN (SELECT slot, min(x) AS min_value, max(x) AS max_value FROM entries GROUP BY slot) USING (slot))"""

BUILD_FEATURE_TABLE = query(
    USABLE_RECORDS,
    _feature_state_ctes("usable_records"),
    f"""SELECT record_no, part_1_2, {_scaled_numbers("usable_records")}, {_slot("crm_cd_desc")} AS desc_slot,
        {_slot("area_name")} AS area_slot, {_slot("vict_sex")} AS sex_slot, {_WIDTH}
    FROM usable_records""",
)

CATEGORY_VOCABULARIES = query(
    USABLE_INCIDENTS, _feature_state_ctes("usable"), "SELECT * FROM vocabulary"
)

ASSEMBLE_FEATURE_VECTORS = query(
    USABLE_INCIDENTS,
    _feature_state_ctes("usable"),
    _ENTRIES,
    """SELECT incident_id, count(*)::INT AS width, coalesce(list(slot ORDER BY slot) FILTER (x <> 0), []) AS slots,
        coalesce(list(x ORDER BY slot) FILTER (x <> 0), []) AS slot_values
    FROM entries GROUP BY incident_id""",
)

FEATURE_SLOT_SUMMARY = query(
    USABLE_INCIDENTS,
    _feature_state_ctes("usable"),
    _ENTRIES,
    _SCALED,
    """SELECT slot, field_name, category, min_value, max_value, avg(y) FILTER (label = 0) AS mean_label0,
        avg(y) FILTER (label = 1) AS mean_label1
    FROM scaled GROUP BY ALL""",
)

ENCODE_REPORTS_WITH_SAVED_STATE = query(
    USABLE_INCIDENTS,
    REPORTS,
    _feature_state_ctes("usable", drop_last=False),
    f"""SELECT message_id, {_scaled_numbers("usable")}, {_slot("crm_cd_desc")} AS desc_slot,
        {_slot("area_name")} AS area_slot, {_WIDTH}
    FROM scorable WHERE EXISTS (FROM usable)""",
)

DENSE_TRAINING_ROWS = query(
    USABLE_INCIDENTS,
    _feature_state_ctes("usable"),
    _ENTRIES,
    _SCALED,
    """SELECT incident_id, list(y ORDER BY slot) AS features, label, (1 + label)::DOUBLE AS weight
    FROM scaled GROUP BY incident_id, label""",
)
