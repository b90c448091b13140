"""Reference SQL (DuckDB dialect) for the badge jobs at 2024-02-15 08:00."""

from campusflow.plans.course_feed_sql import ENROLLMENT_ENVELOPES
from campusflow.plans.identity_sql import ACCESS_CREDENTIALS_SCAN

BADGE_EXPORT = """
WITH env AS (
  SELECT c.id_num, min(s.first_begin_dte) AS first_start, max(s.last_end_dte) AS last_end
  FROM course_hist c JOIN section_master s
    ON upper(rtrim(c.crs_cde)) = upper(rtrim(s.crs_cde))
   AND upper(rtrim(c.yr_cde)) = upper(rtrim(s.yr_cde))
   AND upper(rtrim(c.trm_cde)) = upper(rtrim(s.trm_cde))
  WHERE upper(rtrim(c.trm_cde)) <> 'TR'
  GROUP BY c.id_num)
SELECT DISTINCT n.first_name, n.last_name, lower(n.email_address) AS email, 'FALSE' AS remote_unlock,
       n.id_num AS external_id, n.prox_id AS card_id, 'SAMPLE' AS card_type, 'SAMPLE' AS card_format,
       'TRUE' AS use_for_gateway, 0 AS facility_code
FROM course_hist c
JOIN name_master n ON n.id_num = c.id_num
JOIN year_terms y ON upper(rtrim(c.trm_cde)) = upper(rtrim(y.trm_cde))
                 AND upper(rtrim(c.yr_cde)) = upper(rtrim(y.yr_cde))
JOIN env e ON e.id_num = c.id_num
WHERE TIMESTAMP '2024-02-15 08:00:00' BETWEEN e.first_start - INTERVAL 3 DAY AND e.last_end
  AND n.prox_id IS NOT NULL AND trim(n.prox_id) <> ''
  AND upper(rtrim(n.employee_of_colleg)) = 'N'
"""

BADGE_ACCESS_EXPIRED = f"""
SELECT c.credential_id, c.user_id, n.id_num, c.card_id, e.first_start, e.last_end
FROM ({ACCESS_CREDENTIALS_SCAN}) c
JOIN name_master n ON n.id_num = TRY_CAST(trim(c.external_id) AS BIGINT)
LEFT JOIN ({ENROLLMENT_ENVELOPES}) e ON e.id_num = n.id_num
WHERE upper(rtrim(n.employee_of_colleg)) = 'N'
  AND NOT coalesce(TIMESTAMP '2024-02-15 08:00:00' BETWEEN e.first_start - INTERVAL 3 DAY AND e.last_end, false)
"""
