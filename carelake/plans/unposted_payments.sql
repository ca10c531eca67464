-- uses: silver_transactions
-- Clean unpaid transactions for which a payment landed after their first version.
WITH first AS (
  SELECT datasource, transactionid, min(landing_date) AS first_day FROM hosp_transactions GROUP BY ALL
), postings AS (
  SELECT h.*, row_number() OVER (PARTITION BY h.datasource, h.transactionid
    ORDER BY h.modifieddate DESC NULLS LAST, h.landing_date DESC NULLS LAST, h.paidamount DESC NULLS LAST,
      h.paiddate DESC NULLS LAST) AS rn
  FROM hosp_transactions h JOIN first f USING (datasource, transactionid)
  WHERE h.paidamount IS NOT NULL AND h.landing_date > f.first_day
)
SELECT t.transaction_id, t._source_system, t.payor_id, t.line_of_business, t.service_date,
       p.paidamount AS paid_amount, CAST(epoch_ms(p.paiddate) AS DATE) AS paid_date, p.landing_date AS posted_on
FROM silver_transactions t
JOIN postings p ON t.src_transaction_id = p.transactionid AND t._source_system = p.datasource AND p.rn = 1
WHERE NOT t._is_quarantined AND t.paid_amount IS NULL
