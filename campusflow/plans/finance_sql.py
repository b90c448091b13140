"""Reference SQL (DuckDB dialect) for the finance queries at their default run time.

Each constant restates one query independently over views named after the
tables; the test suite runs both and compares the rows.
"""

# Journal-line mapping of one transaction row ``t``.
_JOURNAL_SELECT = """
    t.appid AS tranid,
    CASE WHEN t.acct_cde IS NULL THEN NULL
         WHEN substr(t.acct_cde, 1, 1) = '' THEN 0
         WHEN substr(t.acct_cde, 1, 1) = '6' THEN 7
         WHEN substr(t.acct_cde, 1, 1) = '7' THEN 6
         WHEN substr(t.acct_cde, 1, 1) IN ('2', '5') THEN 9
         ELSE CAST(substr(t.acct_cde, 1, 1) AS INTEGER) END AS subsidiary,
    coalesce(t.source_cde, '') || coalesce(CAST(t.group_num AS VARCHAR), '') AS memo,
    '' AS postingperiod,
    strftime(t.trans_dte, '%m/%d/%Y') AS trandate,
    t.job_time AS JOB_TIME,
    t.acct_cde AS ACCT_CDE,
    substr(t.acct_cde, 21, 4) AS journalItemLine_account,
    CAST(CASE WHEN t.trans_amt > 0 THEN t.trans_amt ELSE 0 END AS DECIMAL(19,2)) AS journalItemLine_debitAmount,
    CAST(CASE WHEN t.trans_amt < 0 THEN -t.trans_amt ELSE 0 END AS DECIMAL(19,2)) AS journalItemLine_creditAmount,
    t.trans_desc AS journalItemLine_memo,
    t.id_num AS journalItemLine_studentID,
    coalesce(t.chg_yr_tran_hist, '') || coalesce(t.chg_trm_tran_hist, '') AS journalItemLine_term,
    substr(t.acct_cde, 16, 4) AS journalItemLine_department,
    CASE WHEN substr(t.acct_cde, 6, 1) IN ('2', '3') THEN 4 ELSE 5 END AS journalItemLine_restriction,
    substr(t.acct_cde, 11, 2) AS journalItemLine_functions
"""

_MAPPABLE = """
    (t.acct_cde IS NULL OR (
        (substr(t.acct_cde, 1, 1) = '' OR regexp_full_match(substr(t.acct_cde, 1, 1), '[0-9]'))
        AND (substr(t.acct_cde, 6, 1) = '' OR regexp_full_match(substr(t.acct_cde, 6, 1), '[0-9]'))))
"""

_RULES = """
    upper(rtrim(t.source_cde)) IN ('JL', 'CG', 'RC', 'MS', 'TP', 'FA', 'IV', 'VD')
    AND upper(rtrim(t.encumb_gl_trans_st)) IN ('C', 'Y')
    AND t.id_num IS NOT NULL
"""

_WINDOW = """
    t.trans_dte >= TIMESTAMP '2024-10-15 10:00:00' AND t.trans_dte < TIMESTAMP '2024-11-15 10:00:00'
"""

STUDENT_CHARGES_EXPORT = f"""
SELECT DISTINCT {_JOURNAL_SELECT}
FROM trans_hist t
WHERE {_RULES} AND {_WINDOW} AND {_MAPPABLE}
  AND NOT EXISTS (SELECT 1 FROM charge_log l WHERE l.tranid = t.appid)
"""

ELIGIBLE_TRANSACTIONS = f"""
SELECT DISTINCT t.appid, t.id_num, t.trans_dte, t.job_time,
       upper(rtrim(t.source_cde)) AS source_cde,
       upper(rtrim(t.encumb_gl_trans_st)) AS encumb_gl_trans_st, t.trans_amt
FROM trans_hist t
WHERE {_RULES} AND {_WINDOW}
"""

JOURNAL_LINE_MAPPING = f"""
SELECT DISTINCT {_JOURNAL_SELECT}
FROM trans_hist t
WHERE {_MAPPABLE}
"""

TRANSACTION_REJECTS = """
SELECT DISTINCT appid, acct_cde,
       CASE WHEN substr(acct_cde, 1, 1) <> '' AND NOT regexp_full_match(substr(acct_cde, 1, 1), '[0-9]')
            THEN 'subsidiary' ELSE 'restriction' END AS reason
FROM trans_hist
WHERE acct_cde IS NOT NULL AND (
    (substr(acct_cde, 1, 1) <> '' AND NOT regexp_full_match(substr(acct_cde, 1, 1), '[0-9]'))
    OR (substr(acct_cde, 6, 1) <> '' AND NOT regexp_full_match(substr(acct_cde, 6, 1), '[0-9]')))
"""

LEDGER_DUPLICATES = """
SELECT tranid, count(*) AS times, min(import_time) AS first_import, max(import_time) AS last_import
FROM charge_log GROUP BY tranid HAVING count(*) >= 2
"""

LEDGER_ORPHANS = """
SELECT tranid, count(*) AS logged, max(import_time) AS last_import
FROM charge_log l
WHERE NOT EXISTS (SELECT 1 FROM trans_hist t WHERE t.appid = l.tranid)
GROUP BY tranid
"""

AGED_OUT_UNEXPORTED = f"""
SELECT DISTINCT t.appid, t.id_num, t.trans_dte, t.job_time,
       CAST(floor(epoch_us(t.job_time - t.trans_dte) / 86400000000.0) AS INTEGER) AS days_late
FROM trans_hist t
WHERE {_RULES} AND t.trans_dte < TIMESTAMP '2024-10-15 10:00:00'
  AND NOT EXISTS (SELECT 1 FROM charge_log l WHERE l.tranid = t.appid)
"""

JOURNAL_TOTALS_BY_MONTH = f"""
WITH d AS (
  SELECT DISTINCT t.appid,
         CASE WHEN substr(t.acct_cde, 1, 1) = '' THEN 0
              WHEN substr(t.acct_cde, 1, 1) = '6' THEN 7
              WHEN substr(t.acct_cde, 1, 1) = '7' THEN 6
              WHEN substr(t.acct_cde, 1, 1) IN ('2', '5') THEN 9
              ELSE CAST(substr(t.acct_cde, 1, 1) AS INTEGER) END AS subsidiary,
         CAST(date_trunc('month', t.trans_dte) AS DATE) AS month,
         t.trans_amt
  FROM trans_hist t
  WHERE t.acct_cde IS NOT NULL AND {_MAPPABLE})
SELECT subsidiary, month, count(*) AS lines,
       CAST(coalesce(sum(CASE WHEN trans_amt > 0 THEN trans_amt ELSE 0 END), 0) AS DECIMAL(38,2)) AS debit,
       CAST(coalesce(sum(CASE WHEN trans_amt < 0 THEN -trans_amt ELSE 0 END), 0) AS DECIMAL(38,2)) AS credit
FROM d GROUP BY subsidiary, month
"""

LEDGER_IMPORT_SUMMARY = """
SELECT CAST(import_time AS DATE) AS import_date, count(*) AS entries, count(DISTINCT tranid) AS distinct_ids,
       min(trandate) AS earliest_trandate, max(trandate) AS latest_trandate
FROM charge_log GROUP BY 1
"""

DISTINCT_TRANSACTIONS = """
SELECT DISTINCT * FROM trans_hist
"""

STUDENT_ACCOUNT_STATEMENT = """
SELECT id_num, appid, trans_dte, trans_desc, trans_amt,
       CAST(sum(coalesce(trans_amt, 0)) OVER (PARTITION BY id_num ORDER BY trans_dte, appid
                                              ROWS UNBOUNDED PRECEDING) AS DECIMAL(38, 2)) AS balance
FROM (SELECT DISTINCT ON (appid) * FROM trans_hist
      WHERE id_num IS NOT NULL AND upper(rtrim(encumb_gl_trans_st)) IN ('C', 'Y'))
"""

# Pays the charges one by one, in order, with the account's credits.
STUDENT_ACCOUNT_AGING = """
WITH t AS (
  SELECT DISTINCT ON (appid) id_num, appid, trans_dte, trans_amt FROM trans_hist
  WHERE id_num IS NOT NULL AND upper(rtrim(encumb_gl_trans_st)) IN ('C', 'Y') AND trans_dte < TIMESTAMP '2024-11-15 10:00:00'),
credits AS (SELECT id_num, -sum(trans_amt) AS paid FROM t WHERE trans_amt < 0 GROUP BY id_num),
charges AS (
  SELECT id_num, trans_amt, date_diff('day', CAST(trans_dte AS DATE), DATE '2024-11-15') AS age,
         sum(trans_amt) OVER (PARTITION BY id_num ORDER BY trans_dte, appid ROWS UNBOUNDED PRECEDING) AS so_far
  FROM t WHERE trans_amt > 0),
unpaid AS (
  SELECT id_num, age, least(trans_amt, greatest(so_far - coalesce(paid, 0), 0)) AS rest
  FROM charges LEFT JOIN credits USING (id_num))
SELECT id_num, CAST(sum(rest) AS DECIMAL(38, 2)) AS owed,
       CAST(coalesce(sum(rest) FILTER (WHERE age <= 30), 0) AS DECIMAL(38, 2)) AS days_0_30,
       CAST(coalesce(sum(rest) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(38, 2)) AS days_31_60,
       CAST(coalesce(sum(rest) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(38, 2)) AS days_61_90,
       CAST(coalesce(sum(rest) FILTER (WHERE age > 90), 0) AS DECIMAL(38, 2)) AS days_over_90
FROM unpaid GROUP BY id_num HAVING sum(rest) > 0
"""
