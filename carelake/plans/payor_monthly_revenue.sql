-- uses: silver_transactions
-- Billed, collected and unpaid per payor, hospital and service month.
WITH m AS (
  SELECT payor_id, _source_system, strftime(service_date, '%Y-%m') AS report_month, count(*) AS transactions,
         sum(CAST(amount AS DECIMAL(18, 6))) AS b, sum(CAST(paid_amount AS DECIMAL(18, 6))) AS p,
         count(*) FILTER (WHERE paid_amount IS NULL) AS unpaid_transactions
  FROM silver_transactions WHERE NOT _is_quarantined GROUP BY ALL
)
SELECT payor_id, _source_system, report_month, transactions, CAST(b AS DOUBLE) AS billed,
       CAST(p AS DOUBLE) AS paid, unpaid_transactions,
       CASE WHEN p IS NULL OR b = 0 THEN NULL ELSE CAST(p AS DOUBLE) / CAST(b AS DOUBLE) END AS collection_rate
FROM m
