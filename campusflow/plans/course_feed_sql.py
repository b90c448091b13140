"""Reference SQL (DuckDB dialect) for the course-feed queries at 2024-02-15 08:00.

Active window: begins by 2024-02-29 08:00 (+14 days) and ends on or after
2024-02-01 08:00 (-14 days), or 2024-02-08 08:00 for the 7-day extracts.
"""

_ACTIVE = ("first_begin_dte <= TIMESTAMP '2024-02-29 08:00:00' "
           "AND last_end_dte >= TIMESTAMP '2024-02-01 08:00:00'")
_ACTIVE_7 = ("first_begin_dte <= TIMESTAMP '2024-02-29 08:00:00' "
             "AND last_end_dte >= TIMESTAMP '2024-02-08 08:00:00'")


def _same_section(a: str, b: str) -> str:
    return " AND ".join(f"upper(rtrim({a}.{c})) = upper(rtrim({b}.{c}))"
                        for c in ("crs_cde", "yr_cde", "trm_cde"))


STUDENTS_EXTRACT = f"""
WITH led AS (
  SELECT s.* FROM section_master s
  WHERE {_ACTIVE.replace('first_begin_dte', 's.first_begin_dte').replace('last_end_dte', 's.last_end_dte')}
    AND EXISTS (SELECT 1 FROM faculty_load f WHERE {_same_section('f', 's')}
                AND upper(rtrim(f.lead_instrctr_flg)) = 'Y')),
ids AS (
  SELECT DISTINCT c.id_num FROM course_hist c JOIN led s ON {_same_section('c', 's')}
  WHERE c.drop_flag IS NULL AND c.withdrawal_dte IS NULL),
p AS (SELECT n.*, list_filter(n.identifiers, lambda x: upper(rtrim(x.identifier_type)) = 'NETWK') AS nw
      FROM name_master n WHERE n.id_num IN (SELECT id_num FROM ids))
SELECT DISTINCT first_name, last_name, email_address AS email, CAST(id_num AS VARCHAR) AS school_id
FROM p WHERE len(nw) = 0
UNION
SELECT DISTINCT first_name, last_name, email_address, u.x.identifier
FROM (SELECT *, unnest(nw) AS x FROM p) u WHERE u.x.end_dte IS NULL
"""

FACULTY_STAFF_EXTRACT = f"""
WITH t AS (
  SELECT DISTINCT f.instrctr_id_num AS id_num FROM faculty_load f JOIN section_master s ON {_same_section('f', 's')}
  WHERE {_ACTIVE.replace('first_begin_dte', 's.first_begin_dte').replace('last_end_dte', 's.last_end_dte')}),
p AS (
  SELECT n.*, list_filter(n.identifiers, lambda x: upper(rtrim(x.identifier_type)) = 'NETWK'
          AND NOT coalesce(regexp_full_match(trim(x.identifier), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AS rel
  FROM name_master n WHERE n.id_num IN (SELECT id_num FROM t))
SELECT DISTINCT first_name, last_name, email_address AS email, id_num AS employee_id
FROM p
WHERE len(rel) = 0
   OR len(list_filter(rel, lambda x: x.end_dte IS NULL OR x.end_dte >= TIMESTAMP '2024-02-15 08:00:00')) > 0
"""

COURSES_EXTRACT = f"""
SELECT DISTINCT formatted_course_title AS title, dept_comp_cde AS parent_academic_unit,
       coalesce(formatted_catalog_cde, coalesce(crs_comp1, '') || coalesce(crs_comp2, '')) AS abbreviation
FROM section_master WHERE {_ACTIVE}
"""

TERMS_EXTRACT = """
SELECT yr_trm_desc, trm_begin_dte AS start_date, trm_end_dte AS end_date
FROM year_terms
WHERE trm_begin_dte <= TIMESTAMP '2024-02-15 08:00:00' AND trm_end_dte >= TIMESTAMP '2024-02-15 08:00:00'
"""

COURSE_SECTIONS_EXTRACT = f"""
WITH a AS (SELECT * FROM section_master WHERE {_ACTIVE}),
n AS (SELECT a.*, (SELECT count(*) FROM a b WHERE b.x_listed_parnt_crs IS NOT NULL
                   AND upper(rtrim(b.x_listed_parnt_crs)) = upper(rtrim(a.x_listed_parnt_crs))) AS n
      FROM a)
SELECT rtrim(crs_title || coalesce(crs_title_2, '')) AS title,
       rtrim(coalesce(formatted_catalog_cde, coalesce(crs_comp1, '') || coalesce(crs_comp2, ''))) AS course_id,
       rtrim(formatted_crs_cde) AS section_id,
       first_begin_dte AS start_date, last_end_dte AS end_date,
       CASE WHEN n > 1 THEN rtrim(x_listed_parnt_crs) END AS cross_list_code,
       CASE WHEN upper(rtrim(x_listed_section)) = 'C' THEN NULL WHEN n > 1 THEN 'P' END AS is_primary_course
FROM n
"""

STUDENT_ENROLLMENTS_EXTRACT = f"""
WITH terms AS (SELECT DISTINCT ON (upper(rtrim(yr_cde)), upper(rtrim(trm_cde))) * FROM year_terms)
SELECT rtrim(s.formatted_crs_cde) AS section_id, y.yr_trm_desc AS term, n.email_address AS email
FROM course_hist c
JOIN section_master s ON {_same_section('c', 's')}
JOIN name_master n ON n.id_num = c.id_num
LEFT JOIN terms y ON upper(rtrim(y.yr_cde)) = upper(rtrim(s.yr_cde)) AND upper(rtrim(y.trm_cde)) = upper(rtrim(s.trm_cde))
WHERE c.drop_flag IS NULL AND c.withdrawal_dte IS NULL
  AND {_ACTIVE_7.replace('first_begin_dte', 's.first_begin_dte').replace('last_end_dte', 's.last_end_dte')}
"""

INSTRUCTOR_ASSIGNMENTS_EXTRACT = f"""
WITH terms AS (SELECT DISTINCT ON (upper(rtrim(yr_cde)), upper(rtrim(trm_cde))) * FROM year_terms)
SELECT rtrim(s.formatted_crs_cde) AS section_id, y.yr_trm_desc AS term,
       CASE WHEN n.id_num = 1000002 THEN 'staff-tba@example.edu' ELSE n.email_address END AS email,
       'Primary Instructor' AS role
FROM section_master s
LEFT JOIN name_master n ON n.id_num = s.lead_instructr_id
LEFT JOIN terms y ON upper(rtrim(y.yr_cde)) = upper(rtrim(s.yr_cde)) AND upper(rtrim(y.trm_cde)) = upper(rtrim(s.trm_cde))
WHERE {_ACTIVE_7.replace('first_begin_dte', 's.first_begin_dte').replace('last_end_dte', 's.last_end_dte')}
"""

ACTIVE_SECTIONS = f"""
SELECT appid, crs_cde, yr_cde, trm_cde, first_begin_dte, last_end_dte FROM section_master WHERE {_ACTIVE}
"""

CROSS_LIST_GROUPS = f"""
SELECT lower(rtrim(x_listed_parnt_crs)) AS parent_code, count(*) AS sections,
       count(*) FILTER (WHERE x_listed_section IS NULL OR upper(rtrim(x_listed_section)) <> 'C') AS primaries
FROM section_master WHERE {_ACTIVE} AND x_listed_parnt_crs IS NOT NULL
GROUP BY 1
"""

CURRENT_NETWORK_IDS = """
SELECT DISTINCT id_num, x.identifier AS identifier,
       coalesce(regexp_full_match(trim(x.identifier), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS numeric
FROM (SELECT id_num, unnest(identifiers) AS x FROM name_master)
WHERE upper(rtrim(x.identifier_type)) = 'NETWK'
  AND (x.end_dte IS NULL OR x.end_dte >= TIMESTAMP '2024-02-15 08:00:00')
"""

SECTIONS_WITHOUT_LEAD = f"""
SELECT s.appid, s.crs_cde, s.yr_cde, s.trm_cde,
       (SELECT count(*) FROM course_hist c WHERE {_same_section('c', 's')}
          AND c.drop_flag IS NULL AND c.withdrawal_dte IS NULL) AS enrolled
FROM section_master s
WHERE {_ACTIVE.replace('first_begin_dte', 's.first_begin_dte').replace('last_end_dte', 's.last_end_dte')}
  AND NOT EXISTS (SELECT 1 FROM faculty_load f WHERE {_same_section('f', 's')}
                  AND upper(rtrim(f.lead_instrctr_flg)) = 'Y')
"""

ENROLLMENT_ORPHANS = f"""
SELECT crs_cde, yr_cde, trm_cde, count(*) AS rows, count(DISTINCT id_num) AS students
FROM course_hist c
WHERE NOT EXISTS (SELECT 1 FROM section_master s WHERE {_same_section('c', 's')})
GROUP BY crs_cde, yr_cde, trm_cde
"""

ENROLLMENT_ENVELOPES = f"""
SELECT c.id_num, min(s.first_begin_dte) AS first_start, max(s.last_end_dte) AS last_end,
       count(DISTINCT s.appid) AS sections
FROM course_hist c JOIN section_master s ON {_same_section('c', 's')}
WHERE upper(rtrim(c.trm_cde)) <> 'TR'
GROUP BY c.id_num
"""
