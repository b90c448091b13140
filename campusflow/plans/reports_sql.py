"""Reference SQL (DuckDB dialect) for grading, housing and directory queries.

Grading: term 2023 SP subterm SP, kind 1; fixes on section 100000. Housing
session 2024FA. Contact group 'All Staff'.
"""

_COLS = """section_master_appid, grade_period_def_appid, grade_period_open_date, grade_period_close_date,
  grade_scale_def_appid, credit_type_def_appid, grades_entered, sent_open_message, sent_close_message,
  change_user, change_job, change_time"""

GRADE_PERIOD_GAPS = """
SELECT DISTINCT s.appid AS APPID FROM section_master s
WHERE upper(rtrim(s.yr_cde)) = '2023' AND upper(rtrim(s.trm_cde)) = 'SP' AND upper(rtrim(s.subterm_cde)) = 'SP'
  AND s.appid IN (SELECT section_master_appid FROM grade_periods)
  AND s.appid NOT IN (SELECT section_master_appid FROM grade_periods WHERE grade_period_def_appid = 1)
"""

GRADE_PERIOD_BACKFILL = f"""
SELECT APPID AS section_master_appid, 1 AS grade_period_def_appid,
       TIMESTAMP '2024-02-01 00:00:00' AS grade_period_open_date,
       TIMESTAMP '2024-02-12 00:00:00' AS grade_period_close_date,
       1 AS grade_scale_def_appid, 13 AS credit_type_def_appid, 0 AS grades_entered,
       0 AS sent_open_message, 0 AS sent_close_message, 'registrar.repair' AS change_user,
       'ManualGradePeriodUpdate' AS change_job, TIMESTAMP '2024-01-20 09:00:00' AS change_time
FROM ({GRADE_PERIOD_GAPS})
"""

GRADE_PERIOD_ADD_ONE = f"""
SELECT {_COLS} FROM grade_periods
UNION ALL
SELECT 100000, 3, TIMESTAMP '2024-02-01 00:00:00', TIMESTAMP '2024-02-12 00:00:00', 1, 13, 0, 0, 0,
       'registrar.repair', 'ManualGradePeriodUpdate', TIMESTAMP '2024-01-20 09:00:00'
"""

GRADE_PERIOD_CLOSE_FIX = """
SELECT section_master_appid, grade_period_def_appid, grade_period_open_date,
       CASE WHEN section_master_appid = 100000 AND grade_period_def_appid = 1
            THEN TIMESTAMP '2024-02-14 00:00:00' ELSE grade_period_close_date END AS grade_period_close_date,
       grade_scale_def_appid, credit_type_def_appid, grades_entered, sent_open_message, sent_close_message,
       change_user, change_job, change_time
FROM grade_periods
"""

GRADE_PERIOD_CLEAR_DATES = """
SELECT section_master_appid, grade_period_def_appid,
       CASE WHEN grade_period_def_appid = 1 AND grade_period_close_date IS NOT NULL THEN NULL
            ELSE grade_period_open_date END AS grade_period_open_date,
       CASE WHEN grade_period_def_appid = 1 AND grade_period_close_date IS NOT NULL THEN NULL
            ELSE grade_period_close_date END AS grade_period_close_date,
       grade_scale_def_appid, credit_type_def_appid, grades_entered, sent_open_message, sent_close_message,
       change_user, change_job, change_time
FROM grade_periods
"""

GRADE_PERIOD_CHANGE_PREVIEW = """
SELECT section_master_appid, grade_period_def_appid, grade_period_open_date AS old_open,
       grade_period_close_date AS old_close, CAST(NULL AS TIMESTAMP) AS new_open,
       CAST(NULL AS TIMESTAMP) AS new_close
FROM grade_periods WHERE grade_period_def_appid = 1 AND grade_period_close_date IS NOT NULL
"""

HOUSING_REPORT = """
WITH st AS (SELECT * FROM student_terms WHERE upper(rtrim(yr_cde)) || upper(rtrim(trm_cde)) = '2024FA'),
q AS (SELECT DISTINCT id_num FROM st WHERE upper(rtrim(div_cde)) = 'UG' AND transaction_sts IS NOT NULL
      AND upper(rtrim(transaction_sts)) <> 'D'),
sp AS (SELECT id_num,
              CASE WHEN count(s) > 0 THEN string_agg(s, ', ' ORDER BY s) END AS sports
       FROM (SELECT id_num, unnest(coalesce(sports, [])) AS s FROM st
             UNION ALL SELECT id_num, NULL FROM st) GROUP BY id_num)
SELECT DISTINCT n.id_num AS id_number, n.first_name, n.last_name, n.email_address, n.class_cde AS class_code,
       n.loc_cde AS location, r.sess_cde AS session_code, r.room, r.meal_plan, sp.sports
FROM housing_roster r
JOIN name_master n ON n.id_num = r.student_id_num AND n.is_active_student
JOIN q ON q.id_num = r.student_id_num
LEFT JOIN sp ON sp.id_num = r.student_id_num
WHERE upper(rtrim(r.sess_cde)) = '2024FA'
"""

HOUSING_SPORTS_LISTS = """
SELECT id_num, session, CASE WHEN count(s) > 0 THEN string_agg(s, ', ' ORDER BY s) END AS sports
FROM (SELECT id_num, yr_cde || trm_cde AS session, unnest(coalesce(sports, [])) AS s FROM student_terms
      UNION ALL SELECT id_num, yr_cde || trm_cde, NULL FROM student_terms)
GROUP BY id_num, session
"""

HOUSING_WITHOUT_TERM = """
SELECT r.student_id_num, r.session_goid, r.sess_cde, r.room FROM housing_roster r
WHERE r.sess_cde IS NULL OR NOT EXISTS (
  SELECT 1 FROM student_terms t WHERE t.id_num = r.student_id_num
    AND upper(rtrim(t.yr_cde)) || upper(rtrim(t.trm_cde)) = upper(rtrim(r.sess_cde)))
"""

CONTACT_LIST = """
SELECT displayname AS name, title, department, physicaldeliveryofficename AS office_location,
       mail AS email, telephonenumber AS phone_number
FROM directory_users WHERE len(list_filter(memberof, lambda x: lower(x) = 'all staff')) > 0
"""

GROUP_SIZES = """
SELECT lower(trim(g)) AS group_name, count(DISTINCT samaccountname) AS members,
       count(DISTINCT samaccountname) FILTER (WHERE enabled) AS enabled_members
FROM (SELECT samaccountname, enabled, unnest(memberof) AS g FROM directory_users)
WHERE g IS NOT NULL GROUP BY 1
"""

GRADE_PERIOD_REPAIR_AUDIT = f"""
SELECT 'backfilled' AS repair, section_master_appid, grade_period_def_appid, change_user, change_job, change_time
FROM ({GRADE_PERIOD_BACKFILL})
UNION ALL
SELECT 'cleared', section_master_appid, grade_period_def_appid, change_user, change_job, change_time
FROM grade_periods WHERE grade_period_def_appid = 1 AND grade_period_close_date IS NOT NULL
"""

GRADE_PERIOD_REPAIR_RUN = f"({GRADE_PERIOD_CLEAR_DATES}) UNION ALL ({GRADE_PERIOD_BACKFILL})"
