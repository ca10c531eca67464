-- uses: silver_transactions
-- Transactions more than three population standard deviations from their code's mean.
WITH t AS (SELECT * FROM silver_transactions WHERE NOT _is_quarantined), s AS (
  SELECT procedure_code, count(*) AS n, avg(amount) AS code_mean, stddev_pop(amount) AS code_sd FROM t GROUP BY ALL
)
SELECT t.transaction_id, t._source_system, t.procedure_code, t.amount, s.code_mean, s.code_sd,
       (t.amount - s.code_mean) / s.code_sd AS z_score
FROM t JOIN s USING (procedure_code)
WHERE s.n >= 30 AND s.code_sd > 0 AND abs(t.amount - s.code_mean) > 3 * s.code_sd
