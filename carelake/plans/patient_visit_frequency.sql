-- uses: silver_encounters
-- Encounters per patient and year with departments and mean gap.
SELECT patient_id, _source_system, CAST(year(encounter_date) AS INTEGER) AS year, count(*) AS encounters,
       count(DISTINCT dept_id) AS departments, min(encounter_date) AS first_visit, max(encounter_date) AS last_visit,
       CASE WHEN count(*) > 1 THEN date_diff('day', min(encounter_date), max(encounter_date)) * 1.0 / (count(*) - 1)
       END AS mean_gap_days
FROM silver_encounters WHERE NOT _is_quarantined GROUP BY ALL
