-- uses: silver_transactions, silver_providers, silver_departments, bronze_claims, silver_claims, provider_department_charge, provider_performance, department_analytics, financial_metrics
-- Billed totals across the charge, performance and financial marts; revenue across department and financial marts.
WITH c AS (SELECT _source_system, sum(CAST(total_charge_amount AS DECIMAL(38, 6))) AS v FROM provider_department_charge GROUP BY 1),
p AS (SELECT _source_system, sum(CAST(total_billed_amount AS DECIMAL(38, 6))) AS v FROM provider_performance GROUP BY 1),
fb AS (SELECT _source_system, sum(CAST(total_billed AS DECIMAL(38, 6))) AS v FROM financial_metrics GROUP BY 1),
fr AS (SELECT _source_system, sum(CAST(total_revenue AS DECIMAL(38, 6))) AS v FROM financial_metrics GROUP BY 1),
d AS (SELECT _source_system, sum(CAST(total_revenue AS DECIMAL(38, 6))) AS v FROM department_analytics GROUP BY 1),
billed AS (
  SELECT coalesce(c._source_system, fb._source_system) AS _source_system, 'billed' AS measure,
         c.v AS l, fb.v AS r, p.v AS q
  FROM c FULL OUTER JOIN fb ON c._source_system = fb._source_system
  LEFT JOIN p ON p._source_system = coalesce(c._source_system, fb._source_system)
), revenue AS (
  SELECT coalesce(d._source_system, fr._source_system), 'revenue', d.v, fr.v, d.v
  FROM d FULL OUTER JOIN fr ON d._source_system = fr._source_system
), b AS (SELECT * FROM billed UNION ALL SELECT * FROM revenue)
SELECT _source_system, measure, CAST(l AS DOUBLE) AS left_total, CAST(r AS DOUBLE) AS right_total,
       abs(coalesce(CAST(l AS DOUBLE), 0) - coalesce(CAST(r AS DOUBLE), 0))
         <= 1e-6 * greatest(abs(coalesce(CAST(l AS DOUBLE), 0)), abs(coalesce(CAST(r AS DOUBLE), 0)), 1.0)
       AND abs(coalesce(CAST(l AS DOUBLE), 0) - coalesce(CAST(q AS DOUBLE), 0))
         <= 1e-6 * greatest(abs(coalesce(CAST(l AS DOUBLE), 0)), abs(coalesce(CAST(q AS DOUBLE), 0)), 1.0) AS agrees
FROM b
