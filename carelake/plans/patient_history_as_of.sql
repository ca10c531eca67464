-- uses: silver_transactions, silver_patients
-- Patient attributes of the version valid at each clean transaction's service date.
SELECT t.transaction_id, t._source_system, t.patient_id, t.service_date,
       p.effective_from AS version_effective_from, p.first_name, p.last_name, p.address, p.phone_number,
       p.is_current AS is_current_version
FROM silver_transactions t
LEFT JOIN silver_patients p
  ON NOT p._is_quarantined AND p.patient_id = t.patient_id AND p._source_system = t._source_system
 AND p.effective_from <= CAST(t.service_date AS TIMESTAMP)
 AND (p.effective_to IS NULL OR p.effective_to > CAST(t.service_date AS TIMESTAMP))
WHERE NOT t._is_quarantined
