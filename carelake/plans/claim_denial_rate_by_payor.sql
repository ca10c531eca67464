-- uses: bronze_claims, silver_claims
-- Claim outcomes per payor, payor type and hospital, ignoring case and spacing.
WITH c AS (SELECT *, lower(trim(claim_status)) AS s FROM silver_claims WHERE NOT _is_quarantined)
SELECT payor_id, payor_type, _source_system, count(*) AS claims,
       count(*) FILTER (WHERE s = 'approved') AS approved, count(*) FILTER (WHERE s = 'denied') AS denied,
       count(*) FILTER (WHERE s = 'pending') AS pending,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN ('approved', 'denied', 'pending')) AS other_status,
       CASE WHEN count(*) FILTER (WHERE s IN ('approved', 'denied')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE s = 'denied') * 1.0 / count(*) FILTER (WHERE s IN ('approved', 'denied'))
       END AS denial_rate
FROM c GROUP BY ALL
