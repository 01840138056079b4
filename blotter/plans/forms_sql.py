"""DuckDB SQL reference queries for `forms`."""

from blotter.plans.inputs_sql import query, scored

FORM_DOMAIN_CHECKS = """
    SELECT entry_id, vict_age BETWEEN 0 AND 120 AS age_ok, time_occ BETWEEN 0 AND 2359 AS time_ok,
        hour_occ BETWEEN 0 AND 23 AS hour_ok, vict_sex IN ('Male', 'Female', 'Other') AS sex_ok,
        len(list_filter([age_ok, time_ok, hour_ok, sex_ok], lambda ok: NOT ok))::INT AS n_failed
    FROM form_entries"""

COMPLETE_FORM_ENTRIES = """
    SELECT entry_id, coalesce(e.date_rptd, today) AS date_rptd, coalesce(e.date_occ, today) AS date_occ,
        coalesce(e.vict_age, 30) AS vict_age, coalesce(e.crm_cd_desc, 'VEHICLE - STOLEN') AS crm_cd_desc,
        coalesce(e.area_name, 'Los Angeles') AS area_name, coalesce(e.vict_sex, 'Male') AS vict_sex,
        coalesce(e.time_occ, 1200) AS time_occ, coalesce(e.hour_occ, 14) AS hour_occ,
        coalesce(e.lat, 34.05) AS lat, coalesce(e.lon, -118.25) AS lon,
        list_sum([e.date_rptd IS NULL, e.date_occ IS NULL, e.vict_age IS NULL, e.crm_cd_desc IS NULL,
                  e.area_name IS NULL, e.vict_sex IS NULL, e.time_occ IS NULL, e.hour_occ IS NULL, e.lat IS NULL,
                  e.lon IS NULL]::INT[])::INT AS n_defaulted
    FROM (SELECT *, make_timestamp(epoch_us(submitted_at))::DATE AS today FROM form_entries) e"""

SCORE_FORM_ENTRIES = query(
    f"""accepted AS (
        SELECT * REPLACE (CASE vict_sex WHEN 'Other' THEN 'X' ELSE vict_sex[1] END AS vict_sex)
        FROM ({COMPLETE_FORM_ENTRIES})
        WHERE vict_age BETWEEN 0 AND 120 AND time_occ BETWEEN 0 AND 2359 AND hour_occ BETWEEN 0 AND 23
          AND isfinite(lat) AND isfinite(lon) AND vict_sex IN ('Male', 'Female', 'Other'))""",
    scored("accepted", "entry_id"),
    """SELECT entry_id, score NOT NULL AS accepted, score AS severity,
        CASE WHEN score > 0.5 THEN '1' WHEN score <= 0.5 THEN '0' ELSE 'N/A' END AS shown_class,
        CASE WHEN 1 - score >= 2 / 3 THEN 'High' WHEN 1 - score < 1 / 3 THEN 'Low' ELSE 'Medium' END AS risk_level
    FROM form_entries LEFT JOIN scored USING (entry_id)""",
)
