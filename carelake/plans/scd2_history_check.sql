-- uses: silver_providers, silver_patients
-- Type-2 invariant violations (empty for correct histories).
WITH v AS (
  SELECT 'providers' AS table_name, provider_id AS entity_id, _source_system, is_current, effective_from, effective_to
  FROM silver_providers
  UNION ALL
  SELECT 'patients', patient_id, _source_system, is_current, effective_from, effective_to FROM silver_patients
), n AS (
  SELECT *, lead(effective_from) OVER (PARTITION BY table_name, entity_id, _source_system ORDER BY effective_from) AS nx
  FROM v
), k AS (
  SELECT table_name, entity_id, _source_system, count(*) FILTER (WHERE is_current) AS cur,
         bool_or(nx IS NOT NULL AND effective_to IS DISTINCT FROM nx) AS gap,
         bool_or(effective_to IS NULL AND nx IS NOT NULL) AS open_not_last
  FROM n GROUP BY ALL
)
SELECT table_name, entity_id, _source_system, 'NO_CURRENT' AS problem FROM k WHERE cur = 0
UNION ALL SELECT table_name, entity_id, _source_system, 'MANY_CURRENT' FROM k WHERE cur > 1
UNION ALL SELECT table_name, entity_id, _source_system, 'GAP_OR_OVERLAP' FROM k WHERE gap
UNION ALL SELECT table_name, entity_id, _source_system, 'OPEN_NOT_LAST' FROM k WHERE open_not_last
