-- uses: silver_transactions
-- Distinct transactions billing the same patient, procedure, day and amount.
WITH g AS (
  SELECT _source_system, patient_id, procedure_code, service_date, amount,
         list_sort(list(DISTINCT transaction_id)) AS transaction_ids, count(DISTINCT transaction_id) AS copies
  FROM silver_transactions WHERE NOT _is_quarantined
  GROUP BY _source_system, patient_id, procedure_code, service_date, amount
)
SELECT *, CAST(CAST(amount AS DECIMAL(18, 6)) * (copies - 1) AS DOUBLE) AS excess_amount FROM g WHERE copies >= 2
