-- uses: silver_transactions
-- Open receivables by age bucket as of 2024-12-31.
WITH o AS (
  SELECT *, date_diff('day', service_date, DATE '2024-12-31') AS age FROM silver_transactions
  WHERE NOT _is_quarantined AND service_date <= DATE '2024-12-31' AND amount > 0
    AND (paid_date IS NULL OR paid_date > DATE '2024-12-31')
)
SELECT _source_system, payor_id,
  CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
       WHEN age <= 180 THEN '91-180' ELSE '181+' END AS bucket,
  count(*) AS open_transactions, CAST(sum(CAST(amount AS DECIMAL(18, 6))) AS DOUBLE) AS open_balance
FROM o GROUP BY ALL
