-- uses: silver_transactions
-- Days from service to payment per payor, hospital and line of business.
WITH l AS (
  SELECT *, date_diff('day', service_date, paid_date) AS lag_days FROM silver_transactions
  WHERE NOT _is_quarantined AND paid_date IS NOT NULL
)
SELECT payor_id, _source_system, line_of_business, count(*) AS paid_transactions,
       avg(lag_days) AS mean_lag_days, CAST(quantile_disc(lag_days, 0.5) AS INTEGER) AS median_lag_days,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag_days < 0) AS negative_lags
FROM l GROUP BY ALL
