-- Departments added, removed or renamed between consecutive extracts of each hospital.
WITH days AS (
  SELECT datasource, landing_date, lag(landing_date) OVER (PARTITION BY datasource ORDER BY landing_date) AS prev_day
  FROM (SELECT DISTINCT datasource, landing_date FROM hosp_departments)
), names AS (
  SELECT datasource, landing_date, deptid, list_sort(list(DISTINCT name), 'ASC', 'NULLS LAST') AS n,
         bool_or(name IS NULL) AS has_null
  FROM hosp_departments GROUP BY ALL
), nn AS (
  SELECT datasource, landing_date, deptid,
         CASE WHEN has_null THEN list_append(list_filter(n, lambda x: x IS NOT NULL), NULL) ELSE n END AS names
  FROM names
), cur AS (
  SELECT d.datasource, d.landing_date, d.prev_day, n.deptid, n.names
  FROM days d JOIN nn n ON n.datasource = d.datasource AND n.landing_date = d.landing_date
  WHERE d.prev_day IS NOT NULL
), prv AS (
  SELECT d.datasource, d.landing_date, n.deptid, n.names
  FROM days d JOIN nn n ON n.datasource = d.datasource AND n.landing_date = d.prev_day
)
SELECT coalesce(c.datasource, p.datasource) AS datasource, coalesce(c.deptid, p.deptid) AS deptid,
       coalesce(c.landing_date, p.landing_date) AS landing_date,
       CASE WHEN p.deptid IS NULL THEN 'ADDED' WHEN c.deptid IS NULL THEN 'REMOVED' ELSE 'RENAMED' END AS change,
       coalesce(p.names, []) AS old_names, coalesce(c.names, []) AS new_names
FROM cur c FULL OUTER JOIN prv p
  ON c.datasource = p.datasource AND c.landing_date = p.landing_date AND c.deptid = p.deptid
WHERE p.deptid IS NULL OR c.deptid IS NULL OR c.names IS DISTINCT FROM p.names
