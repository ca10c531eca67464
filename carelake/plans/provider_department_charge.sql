-- uses: silver_transactions, silver_providers, silver_departments
-- Charged amount per provider, hospital and the transaction's department.
SELECT t.provider_id, p.first_name AS provider_first_name, p.last_name AS provider_last_name,
       p.first_name || ' ' || p.last_name AS provider_full_name, p.specialization, t.dept_id,
       d.dept_name, t._source_system,
       CAST(sum(CAST(t.amount AS DECIMAL(18, 6))) AS DOUBLE) AS total_charge_amount
FROM silver_transactions t
LEFT JOIN (
  SELECT dept_id, _source_system, min(dept_name) AS dept_name FROM silver_departments
  WHERE NOT _is_quarantined GROUP BY ALL
) d ON t.dept_id = d.dept_id AND t._source_system = d._source_system
LEFT JOIN silver_providers p
  ON t.provider_id = p.provider_id AND t._source_system = p._source_system AND p.is_current
     AND NOT p._is_quarantined
WHERE NOT t._is_quarantined
GROUP BY ALL
