-- Opening, billed, collected and closing receivables per hospital, payor and month up to 2024-12.
WITH newest AS (
  SELECT datasource, payorid, CAST(amount AS DECIMAL(18, 6)) AS amount, CAST(paidamount AS DECIMAL(18, 6)) AS paid,
         date_trunc('month', epoch_ms(servicedate)) AS service, date_trunc('month', epoch_ms(paiddate)) AS paid_in
  FROM (SELECT *, row_number() OVER (PARTITION BY datasource, transactionid
      ORDER BY modifieddate DESC NULLS LAST, paidamount DESC NULLS LAST, paiddate DESC NULLS LAST,
        servicedate DESC NULLS LAST, amount DESC NULLS LAST, payorid DESC NULLS LAST) AS rn FROM hosp_transactions)
  WHERE rn = 1 AND amount IS NOT NULL AND servicedate IS NOT NULL
), pairs AS (
  SELECT datasource, payorid, min(service) AS first FROM newest GROUP BY ALL
), months AS (
  SELECT datasource, payorid, unnest(generate_series(CAST(first AS TIMESTAMP), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month
  FROM pairs
), sums AS (
  SELECT m.datasource, m.payorid, m.month,
    coalesce((SELECT sum(amount) FROM newest n
      WHERE n.datasource = m.datasource AND n.payorid = m.payorid AND n.service = m.month), 0) AS billed,
    coalesce((SELECT sum(paid) FROM newest n WHERE n.datasource = m.datasource AND n.payorid = m.payorid
      AND CASE WHEN n.paid_in > n.service THEN n.paid_in ELSE n.service END = m.month), 0) AS collected
  FROM months m
), running AS (
  SELECT *, sum(billed - collected) OVER (PARTITION BY datasource, payorid ORDER BY month) AS closing FROM sums
)
SELECT datasource AS _source_system, payorid AS payor_id, strftime(month, '%Y-%m') AS month,
       CAST(closing - billed + collected AS DOUBLE) AS opening_balance, CAST(billed AS DOUBLE) AS billed,
       CAST(collected AS DOUBLE) AS collected, CAST(closing AS DOUBLE) AS closing_balance
FROM running
