-- uses: silver_transactions, silver_departments, department_analytics
-- Each department's share and rank of collected revenue within its hospital and month.
SELECT dept_id, dept_name, report_month, _source_system, total_revenue,
  CASE WHEN total_revenue IS NULL OR sum(total_revenue) OVER g IS NULL OR sum(total_revenue) OVER g = 0 THEN NULL
       ELSE total_revenue / sum(total_revenue) OVER g END AS share,
  CAST(row_number() OVER (PARTITION BY report_month, _source_system
       ORDER BY total_revenue DESC NULLS LAST, dept_id ASC NULLS LAST, dept_name ASC NULLS LAST) AS INTEGER) AS rank
FROM department_analytics
WINDOW g AS (PARTITION BY report_month, _source_system)
