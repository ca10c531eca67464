-- uses: silver_transactions, silver_patients, silver_encounters, silver_cpt_codes, silver_claims
-- One wide row per clean transaction.
SELECT t.patient_id, p.ssn_hash, p.date_of_birth, p.first_name AS patient_first_name,
       p.last_name AS patient_last_name, p.first_name || ' ' || p.last_name AS patient_full_name,
       p.phone_number, p.gender, p.address, t.encounter_id, e.encounter_date, e.encounter_type,
       t.transaction_id, t.service_date, t.visit_type, t.visit_date, t.icd_code, t.line_of_business,
       t.procedure_code, c.procedure_code_category, c.procedure_code_descriptions AS procedure_description,
       t.claim_id, cl.claim_status, cl.claim_date, t.amount_type, t.amount AS transaction_amount,
       t.paid_amount, cl.claim_amount, t._source_system
FROM silver_transactions t
LEFT JOIN silver_patients p
  ON t.patient_id = p.patient_id AND t._source_system = p._source_system AND p.is_current
     AND NOT p._is_quarantined
LEFT JOIN silver_encounters e
  ON t.encounter_id = e.encounter_id AND t._source_system = e._source_system AND NOT e._is_quarantined
LEFT JOIN silver_cpt_codes c ON t.procedure_code = c.cpt_codes AND NOT c._is_quarantined
LEFT JOIN silver_claims cl
  ON t.claim_id = cl.claim_id AND t._source_system = cl._source_system AND NOT cl._is_quarantined
WHERE NOT t._is_quarantined
