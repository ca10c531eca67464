-- uses: silver_transactions
-- Monthly billed per provider with the previous calendar month and change.
WITH b AS (
  SELECT provider_id, _source_system, strftime(service_date, '%Y-%m') AS report_month,
         sum(CAST(amount AS DECIMAL(18, 6))) AS billed
  FROM silver_transactions WHERE NOT _is_quarantined GROUP BY ALL
), j AS (
  SELECT b.*, p.billed AS prev,
         row_number() OVER (PARTITION BY b.provider_id, b._source_system ORDER BY b.report_month) AS active_months
  FROM b LEFT JOIN b p ON p.provider_id = b.provider_id AND p._source_system = b._source_system
   AND p.report_month = strftime(CAST(b.report_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
)
SELECT provider_id, _source_system, report_month, CAST(billed AS DOUBLE) AS billed,
       CAST(prev AS DOUBLE) AS prev_month_billed,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(billed - prev AS DOUBLE) * 100.0 / CAST(prev AS DOUBLE) END AS change_pct,
       CAST(active_months AS INTEGER) AS active_months
FROM j
