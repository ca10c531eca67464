-- uses: silver_transactions
-- Running billed, paid and balance per patient in service order.
WITH t AS (SELECT * FROM silver_transactions WHERE NOT _is_quarantined), r AS (
  SELECT transaction_id, _source_system, patient_id, service_date,
    row_number() OVER w AS seq,
    sum(CAST(amount AS DECIMAL(18, 6))) OVER w AS b,
    sum(CAST(coalesce(paid_amount, 0) AS DECIMAL(18, 6))) OVER w AS p
  FROM t WINDOW w AS (PARTITION BY patient_id, _source_system ORDER BY service_date, transaction_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT transaction_id, _source_system, patient_id, service_date, CAST(seq AS INTEGER) AS seq,
       CAST(b AS DOUBLE) AS cumulative_billed, CAST(p AS DOUBLE) AS cumulative_paid,
       CAST(b - p AS DOUBLE) AS running_balance
FROM r
