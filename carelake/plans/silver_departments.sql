-- Distinct departments of each hospital's latest extract, namespaced.
WITH latest AS (
  SELECT datasource, max(landing_date) AS d FROM hosp_departments GROUP BY datasource
), rows AS (
  SELECT DISTINCT h.deptid, h.name, h.datasource
  FROM hosp_departments h JOIN latest l ON h.datasource = l.datasource AND h.landing_date = l.d
)
SELECT (CASE datasource WHEN 'hospital_a' THEN 'HA-' WHEN 'hospital_b' THEN 'HB-' END) || deptid
         AS dept_id,
       deptid AS src_dept_id, name AS dept_name, datasource AS _source_system,
       (deptid IS NULL OR name IS NULL) AS _is_quarantined
FROM rows
