-- uses: bronze_claims
-- Status sequence of each claim across file revisions.
WITH r AS (
  SELECT _source_system, claimid, CAST(modifieddate AS DATE) AS d, trim(claimstatus) AS s
  FROM bronze_claims WHERE claimid IS NOT NULL
), o AS (
  SELECT *, row_number() OVER (PARTITION BY _source_system, claimid ORDER BY d NULLS LAST, s NULLS LAST) AS seq FROM r
), nn AS (
  SELECT *, lag(s) OVER (PARTITION BY _source_system, claimid ORDER BY seq) AS prev_s FROM o WHERE s IS NOT NULL
), seqs AS (
  SELECT _source_system, claimid, list(s ORDER BY seq) FILTER (WHERE prev_s IS NULL OR prev_s <> s) AS statuses
  FROM nn GROUP BY ALL
), agg AS (
  SELECT _source_system, claimid, count(*) AS revisions, min(d) AS first_modified, max(d) AS last_modified,
         (list(s ORDER BY seq DESC))[1] AS final_status
  FROM o GROUP BY ALL
)
SELECT a.claimid, a._source_system, coalesce(s.statuses, []) AS statuses, a.revisions, a.first_modified,
       a.last_modified, a.final_status, coalesce(lower(a.final_status) IN ('approved', 'denied'), false) AS decided,
       CAST(date_diff('day', a.first_modified, a.last_modified) AS INTEGER) AS days_to_final
FROM agg a LEFT JOIN seqs s USING (_source_system, claimid)
