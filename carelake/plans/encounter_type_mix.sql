-- uses: silver_encounters
-- Share of each encounter kind per department and hospital.
WITH c AS (
  SELECT dept_id, _source_system, lower(trim(encounter_type)) AS encounter_kind, count(*) AS encounters
  FROM silver_encounters WHERE NOT _is_quarantined GROUP BY ALL
)
SELECT *, encounters * 1.0 / sum(encounters) OVER (PARTITION BY dept_id, _source_system) AS share FROM c
