-- uses: silver_transactions, silver_claims
-- Revenue, billed, outstanding and claim outcomes per month, hospital and line of business.
WITH m AS (
  SELECT strftime(t.service_date, '%Y-%m') AS report_month, t._source_system, t.line_of_business,
         sum(CAST(t.paid_amount AS DECIMAL(18, 6))) AS rev, sum(CAST(t.amount AS DECIMAL(18, 6))) AS billed,
         count(DISTINCT cl.claim_id) AS total_claims,
         count(DISTINCT CASE WHEN cl.claim_status = 'Approved' THEN cl.claim_id END) AS successful_claims
  FROM silver_transactions t
  LEFT JOIN silver_claims cl
    ON t.claim_id = cl.claim_id AND t._source_system = cl._source_system AND NOT cl._is_quarantined
  WHERE NOT t._is_quarantined
  GROUP BY ALL
)
SELECT report_month, _source_system, line_of_business, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(billed AS DOUBLE) AS total_billed, CAST(billed - rev AS DOUBLE) AS outstanding_balance,
       total_claims, successful_claims,
       CASE WHEN total_claims = 0 THEN NULL ELSE successful_claims * 100.0 / total_claims END
         AS claim_success_rate
FROM m
