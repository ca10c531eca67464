-- uses: silver_patients
-- Components of current patient versions linked by SSN digest or birth date and name.
WITH RECURSIVE cur AS (
  SELECT patient_id, _source_system, _source_system || '|' || patient_id AS node, ssn_hash, date_of_birth,
         upper(trim(first_name)) AS f, upper(trim(last_name)) AS l
  FROM silver_patients WHERE is_current
), links AS (
  SELECT node, 'ssn|' || ssn_hash AS k FROM cur
  WHERE ssn_hash IS NOT NULL AND ssn_hash <> 'e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855'
  UNION ALL
  SELECT node, 'demo|' || CAST(date_of_birth AS VARCHAR) || '|' || f || '|' || l FROM cur
  WHERE date_of_birth IS NOT NULL AND f IS NOT NULL AND l IS NOT NULL
), edges AS (
  SELECT DISTINCT a.node AS src, b.node AS dst FROM links a JOIN links b ON a.k = b.k
), reach(src, dst) AS (
  SELECT node, node FROM cur
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
), comp AS (
  SELECT r.src AS node, min(c.patient_id) AS person_id FROM reach r JOIN cur c ON c.node = r.dst GROUP BY r.src
), stats AS (
  SELECT person_id, count(*) AS component_size, CAST(count(DISTINCT c._source_system) AS INTEGER) AS hospitals
  FROM comp JOIN cur c USING (node) GROUP BY person_id
)
SELECT c.patient_id, c._source_system, comp.person_id, stats.component_size, stats.hospitals
FROM cur c JOIN comp USING (node) JOIN stats USING (person_id)
