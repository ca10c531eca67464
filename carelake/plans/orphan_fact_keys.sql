-- uses: bronze_cpt_codes, bronze_claims, silver_departments, silver_cpt_codes, silver_claims, silver_providers, silver_patients, silver_encounters, silver_transactions
-- Clean transactions whose foreign keys find no usable dimension row.
WITH t AS (SELECT * FROM silver_transactions WHERE NOT _is_quarantined), o AS (
  SELECT 'departments' AS dimension, _source_system, dept_id AS missing_key, amount FROM t
  WHERE NOT EXISTS (SELECT 1 FROM silver_departments d WHERE NOT d._is_quarantined AND d.dept_id = t.dept_id
                    AND d._source_system = t._source_system)
  UNION ALL
  SELECT 'providers', _source_system, provider_id, amount FROM t
  WHERE NOT EXISTS (SELECT 1 FROM silver_providers p WHERE p.is_current AND NOT p._is_quarantined
                    AND p.provider_id = t.provider_id AND p._source_system = t._source_system)
  UNION ALL
  SELECT 'patients', _source_system, patient_id, amount FROM t
  WHERE NOT EXISTS (SELECT 1 FROM silver_patients p WHERE p.is_current AND NOT p._is_quarantined
                    AND p.patient_id = t.patient_id AND p._source_system = t._source_system)
  UNION ALL
  SELECT 'encounters', _source_system, encounter_id, amount FROM t
  WHERE NOT EXISTS (SELECT 1 FROM silver_encounters e WHERE NOT e._is_quarantined
                    AND e.encounter_id = t.encounter_id AND e._source_system = t._source_system)
  UNION ALL
  SELECT 'claims', _source_system, claim_id, amount FROM t
  WHERE NOT EXISTS (SELECT 1 FROM silver_claims c WHERE NOT c._is_quarantined
                    AND c.claim_id = t.claim_id AND c._source_system = t._source_system)
  UNION ALL
  SELECT 'cpt_codes', _source_system, procedure_code, amount FROM t
  WHERE NOT EXISTS (SELECT 1 FROM silver_cpt_codes c WHERE NOT c._is_quarantined AND c.cpt_codes = t.procedure_code)
)
SELECT dimension, _source_system, missing_key, count(*) AS transactions,
       CAST(sum(CAST(amount AS DECIMAL(18, 6))) AS DOUBLE) AS amount
FROM o GROUP BY ALL
