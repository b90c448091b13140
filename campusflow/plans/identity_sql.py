"""Reference SQL (DuckDB dialect) for the identity and card queries.

Facility '12', student domain '@stu.example.edu'. ``USERS`` and ``CREDENTIALS``
flatten the landed pages and keep one record per id from the latest page.
"""

_USERS = """
users AS (
  WITH pages AS (
    SELECT file_id, modified_at,
           from_json(content, '{"data":[{"id":"BIGINT","externalId":"VARCHAR","title":"VARCHAR","status":"VARCHAR","identity":{"email":"VARCHAR","lastName":"VARCHAR"}}]}') AS j
    FROM landed_files WHERE folder = 'api/users' AND json_valid(content)),
  recs AS (SELECT file_id, modified_at, i AS pos, j.data[i] AS r
           FROM pages, range(1, len(j.data) + 1) t(i))
  SELECT r.id AS user_id, r.externalId AS external_id, r.title AS title, r.status AS status,
         r.identity.email AS email, r.identity.lastName AS last_name
  FROM recs WHERE r IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY modified_at DESC, file_id DESC, pos DESC) = 1)
"""

_CREDENTIALS = """
creds AS (
  WITH pages AS (
    SELECT file_id, modified_at,
           from_json(content, '{"data":[{"id":"BIGINT","card":{"cardId":"VARCHAR","facilityCode":"VARCHAR"},"user":{"id":"BIGINT","externalId":"VARCHAR","identity":{"email":"VARCHAR"}}}]}') AS j
    FROM landed_files WHERE folder = 'api/credentials' AND json_valid(content)),
  recs AS (SELECT file_id, modified_at, i AS pos, j.data[i] AS r
           FROM pages, range(1, len(j.data) + 1) t(i))
  SELECT r.id AS credential_id, r.card.cardId AS card_id, r.card.facilityCode AS facility_code,
         r.user.id AS user_id, r.user.externalId AS external_id, r.user.identity.email AS email
  FROM recs WHERE r IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY modified_at DESC, file_id DESC, pos DESC) = 1)
"""

_FAC = "fac AS (SELECT * FROM creds WHERE facility_code = '12')"

_WINNERS = """
winners AS (
  SELECT nullif(lower(trim(email)), '') AS email, max(credential_id) AS credential_id,
         arg_max(card_id, credential_id) AS card_id, count(*) AS credentials
  FROM fac WHERE nullif(lower(trim(email)), '') IS NOT NULL GROUP BY 1)
"""

_DIR = """
dir AS (
  SELECT nullif(lower(trim(mail)), '') AS email, min(samaccountname) AS samaccountname,
         arg_min(pager, samaccountname) AS pager
  FROM directory_users WHERE nullif(lower(trim(mail)), '') IS NOT NULL GROUP BY 1)
"""

ACCESS_USERS_SCAN = f"WITH {_USERS} SELECT * FROM users"

ACCESS_CREDENTIALS_SCAN = f"WITH {_CREDENTIALS} SELECT * FROM creds"

ACCESS_USERS_PAGE = f"""
WITH {_USERS}
SELECT user_id, email, status FROM users WHERE status = 'A' AND external_id IS NULL
ORDER BY user_id LIMIT 1000 OFFSET 0
"""

LATEST_CARD_PER_EMAIL = f"WITH {_CREDENTIALS}, {_FAC}, {_WINNERS} SELECT * FROM winners"

CARD_SYNC_DIRECTORY = f"""
WITH {_CREDENTIALS}, {_FAC}, {_WINNERS}, {_DIR}
SELECT d.samaccountname, w.email, w.credential_id, d.pager AS old_pager, w.card_id AS new_pager
FROM winners w JOIN dir d ON d.email = w.email
"""

CARD_SYNC_DIRECTORY_MISSES = f"""
WITH {_CREDENTIALS}, {_FAC}, {_WINNERS}, {_DIR}
SELECT w.email, w.credential_id, w.card_id FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM dir d WHERE d.email = w.email)
"""

CARD_SYNC_PROX_ID = f"""
WITH {_CREDENTIALS}, {_FAC},
w AS (SELECT TRY_CAST(trim(external_id) AS BIGINT) AS id_num, max(credential_id) AS credential_id,
             arg_max(card_id, credential_id) AS card_id
      FROM fac WHERE external_id IS NOT NULL AND trim(external_id) <> ''
        AND TRY_CAST(trim(external_id) AS BIGINT) IS NOT NULL
      GROUP BY 1)
SELECT n.id_num, w.credential_id, n.prox_id AS old_prox_id, w.card_id AS new_prox_id
FROM w JOIN name_master n ON n.id_num = w.id_num
"""

CARD_SYNC = f"""
WITH {_CREDENTIALS}, {_FAC}
SELECT credential_id, email, card_id AS PROX_ID, external_id AS ID_NUM FROM fac
"""

BLANK_EXTERNAL_IDS = f"""
WITH {_CREDENTIALS}, {_FAC}
SELECT credential_id, user_id, email, CASE WHEN external_id IS NULL THEN 'null' ELSE 'blank' END AS reason
FROM fac WHERE external_id IS NULL OR trim(external_id) = ''
"""

CARD_REVOKE = f"""
WITH {_CREDENTIALS}
SELECT credential_id, user_id, email FROM creds WHERE lower(trim(email)) LIKE '%@stu.example.edu'
"""

EXTERNAL_ID_BACKFILL = f"""
WITH {_USERS},
cand AS (SELECT user_id, nullif(lower(trim(email)), '') AS k FROM users WHERE status = 'A' AND external_id IS NULL),
p AS (SELECT nullif(lower(trim(email_address)), '') AS k, max(id_num) AS id_num, arg_max(title, id_num) AS title
      FROM name_master WHERE nullif(lower(trim(email_address)), '') IS NOT NULL GROUP BY 1),
m AS (SELECT c.user_id, p.id_num, p.title FROM cand c JOIN p ON p.k = c.k)
SELECT user_id, 'user_patch' AS kind, 1 AS request_order,
       '{{"externalId":"' || id_num || '","title":' || coalesce(to_json(title)::VARCHAR, 'null') || '}}' AS body
FROM m
UNION ALL
SELECT user_id, 'field_patch', 2, '{{"value":"Student Information System"}}' FROM m
"""

EXTERNAL_ID_UNMATCHED = f"""
WITH {_USERS},
cand AS (SELECT user_id, email, nullif(lower(trim(email)), '') AS k FROM users WHERE status = 'A' AND external_id IS NULL)
SELECT user_id, email, CASE WHEN k IS NULL THEN 'no_email' ELSE 'no_match' END AS reason
FROM cand c
WHERE c.k IS NULL OR NOT EXISTS (SELECT 1 FROM name_master n WHERE nullif(lower(trim(n.email_address)), '') = c.k)
"""

DUPLICATE_EMAILS = """
SELECT nullif(lower(trim(email_address)), '') AS email, count(DISTINCT id_num) AS people,
       list_sort(list_distinct(list(id_num))) AS ids, max(id_num) AS winner
FROM name_master WHERE nullif(lower(trim(email_address)), '') IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id_num) >= 2
"""

PEOPLE_SYSTEM_RECONCILE = f"""
WITH {_USERS},
allrows AS (
  SELECT nullif(lower(trim(email_address)), '') AS email, 1 AS p, 0 AS d, 0 AS a, id_num FROM name_master
  UNION ALL SELECT nullif(lower(trim(mail)), ''), 0, 1, 0, NULL FROM directory_users
  UNION ALL SELECT nullif(lower(trim(email)), ''), 0, 0, 1, NULL FROM users)
SELECT email, max(p) = 1 AS in_people, max(d) = 1 AS in_directory, max(a) = 1 AS in_access,
       count(DISTINCT id_num) AS people_ids
FROM allrows WHERE email IS NOT NULL GROUP BY email
"""

REQUEST_OUTCOMES = """
WITH lines AS (
  SELECT unnest(string_split(replace(content, chr(13), ''), chr(10))) AS line
  FROM landed_files WHERE folder = 'api/responses'),
r AS (SELECT json_extract_string(line, '$.kind') AS kind,
             CAST(json_extract(line, '$.status_code') AS INTEGER) AS code
      FROM lines WHERE trim(line) <> ''),
o AS (SELECT kind, CASE WHEN kind = 'credential_delete' THEN 'ok'
                        WHEN kind = 'card_post' AND code = 201 THEN 'ok'
                        WHEN kind = 'card_post' AND code = 400 THEN 'duplicate'
                        WHEN kind = 'user_patch' AND code = 200 THEN 'ok'
                        WHEN kind = 'field_patch' AND code = 204 THEN 'ok'
                        ELSE 'failed' END AS outcome FROM r)
SELECT kind, count(*) AS attempted, count(*) FILTER (WHERE outcome = 'ok') AS succeeded,
       count(*) FILTER (WHERE outcome = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE outcome = 'failed') AS failed
FROM o GROUP BY kind
"""

CARD_SYNC_STREAM = f"""
SELECT id_num, credential_id, new_prox_id AS prox_id FROM ({CARD_SYNC_PROX_ID})
"""

# Follows the links from every record to all it reaches; its group is named for the smallest.
IDENTITY_GROUPS = f"""
WITH RECURSIVE {_USERS},
records AS (
  SELECT 'people' AS system, CAST(id_num AS VARCHAR) AS record_id, lower(trim(email_address)) AS email, id_num AS person FROM name_master
  UNION ALL SELECT 'directory', samaccountname, lower(trim(mail)), NULL FROM directory_users
  UNION ALL SELECT 'access', CAST(user_id AS VARCHAR), lower(trim(email)),
                   CASE WHEN regexp_full_match(trim(external_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(external_id) AS BIGINT) END FROM users),
named AS (SELECT *, system || ':' || record_id AS record FROM records),
links AS (
  SELECT a.record AS a, b.record AS b FROM named a JOIN named b ON a.email = b.email AND a.email <> ''
  UNION SELECT a.record, b.record FROM named a JOIN named b ON a.person = b.person AND a.system <> b.system),
reach AS (
  SELECT record AS a, record AS b FROM named
  UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
placed AS (SELECT a AS record, min(b) AS group_id FROM reach GROUP BY a),
rows_placed AS (SELECT DISTINCT system, record_id, group_id FROM named JOIN placed USING (record))
SELECT system, record_id, group_id, count(*) FILTER (WHERE system = 'people') OVER g AS people,
       count(*) FILTER (WHERE system = 'directory') OVER g AS directory_accounts, count(*) FILTER (WHERE system = 'access') OVER g AS access_accounts
FROM rows_placed WINDOW g AS (PARTITION BY group_id)
"""
