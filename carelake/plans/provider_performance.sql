-- uses: silver_transactions, silver_providers, silver_claims
-- Encounters, billed amount and claim outcomes per provider, month and hospital.
WITH m AS (
  SELECT t.provider_id, p.first_name AS provider_first_name, p.last_name AS provider_last_name,
         p.specialization, strftime(t.service_date, '%Y-%m') AS report_month, t._source_system,
         count(DISTINCT t.encounter_id) AS total_encounters,
         CAST(sum(CAST(t.amount AS DECIMAL(18, 6))) AS DOUBLE) AS total_billed_amount,
         count(DISTINCT cl.claim_id) AS total_claims,
         count(DISTINCT CASE WHEN cl.claim_status = 'Approved' THEN cl.claim_id END) AS successful_claims
  FROM silver_transactions t
  LEFT JOIN silver_providers p
    ON t.provider_id = p.provider_id AND t._source_system = p._source_system AND p.is_current
       AND NOT p._is_quarantined
  LEFT JOIN silver_claims cl
    ON t.claim_id = cl.claim_id AND t._source_system = cl._source_system AND NOT cl._is_quarantined
  WHERE NOT t._is_quarantined
  GROUP BY ALL
)
SELECT *, CASE WHEN total_claims = 0 THEN NULL ELSE successful_claims * 100.0 / total_claims END
            AS claim_success_rate
FROM m
