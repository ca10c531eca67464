-- Paid so far and expected in the end per hospital and service month, as of 2024-12-31.
WITH newest AS (
  SELECT *, CAST(epoch_ms(servicedate) AS DATE) AS service, CAST(epoch_ms(paiddate) AS DATE) AS paid_on
  FROM (SELECT *, row_number() OVER (PARTITION BY datasource, transactionid
      ORDER BY modifieddate DESC NULLS LAST, paidamount DESC NULLS LAST, paiddate DESC NULLS LAST,
        servicedate DESC NULLS LAST) AS rn FROM hosp_transactions WHERE landing_date <= DATE '2024-12-31')
  WHERE rn = 1 AND paidamount IS NOT NULL AND paiddate IS NOT NULL AND servicedate IS NOT NULL
), payments AS (
  SELECT datasource, date_trunc('month', service) AS s, CAST(paidamount AS DECIMAL(18, 6)) AS paid,
         greatest(0, date_diff('month', date_trunc('month', service), date_trunc('month', paid_on))) AS lag,
         date_diff('month', date_trunc('month', service), DATE '2024-12-01') AS n
  FROM newest WHERE service <= DATE '2024-12-31' AND paid_on <= DATE '2024-12-31'
), months AS (
  SELECT DISTINCT datasource, s, n FROM payments
), cumulated AS (
  SELECT m.datasource, m.s, m.n, k.k, coalesce(sum(p.paid), 0) AS c
  FROM months m JOIN (SELECT unnest(generate_series(0, 1200)) AS k) k ON k.k <= m.n
  LEFT JOIN payments p ON p.datasource = m.datasource AND p.s = m.s AND p.lag <= k.k
  GROUP BY ALL
), growth AS (
  SELECT a.datasource, a.k, CASE WHEN sum(a.c) = 0 THEN 1 ELSE CAST(sum(b.c) AS DOUBLE) / CAST(sum(a.c) AS DOUBLE) END AS f
  FROM cumulated a JOIN cumulated b ON a.datasource = b.datasource AND a.s = b.s AND b.k = a.k + 1
  GROUP BY ALL
), factors AS (
  SELECT c.datasource, c.s, CAST(c.c AS DOUBLE) AS paid,
         coalesce((SELECT product(f) FROM growth g WHERE g.datasource = c.datasource AND g.k >= c.n), 1) AS factor
  FROM cumulated c WHERE c.k = c.n
)
SELECT datasource AS _source_system, strftime(s, '%Y-%m') AS service_month, paid AS paid_to_date,
       factor AS completion_factor, paid * factor AS expected_final_paid
FROM factors
