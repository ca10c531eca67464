-- uses: silver_encounters
-- Inpatient stays and whether the patient was readmitted within 30 days.
WITH s AS (
  SELECT * FROM silver_encounters WHERE NOT _is_quarantined AND lower(trim(encounter_type)) = 'inpatient'
), n AS (
  SELECT a.encounter_id, a._source_system, a.patient_id, a.dept_id, a.encounter_date,
         (SELECT min(b.encounter_date) FROM s b WHERE b.patient_id = a.patient_id
            AND b._source_system = a._source_system AND b.encounter_date > a.encounter_date) AS next_inpatient_date
  FROM s a
)
SELECT *, coalesce(date_diff('day', encounter_date, next_inpatient_date) BETWEEN 1 AND 30, false) AS readmitted
FROM n
