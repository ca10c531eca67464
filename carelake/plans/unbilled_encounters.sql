-- uses: silver_encounters, silver_transactions
-- Clean encounters up to 2024-12-31 that no clean billing line references.
SELECT e.encounter_id, e._source_system, e.patient_id, e.dept_id, e.provider_id, e.encounter_type,
       e.encounter_date, date_diff('day', e.encounter_date, DATE '2024-12-31') AS days_unbilled
FROM silver_encounters e
WHERE NOT e._is_quarantined AND e.encounter_date <= DATE '2024-12-31'
  AND NOT EXISTS (SELECT 1 FROM silver_transactions t WHERE NOT t._is_quarantined
                  AND t.encounter_id = e.encounter_id AND t._source_system = e._source_system)
