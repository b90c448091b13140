import csv
import io
import json
from collections import Counter

import duckdb
import pytest

from campusflow.plans import identity as idn
from campusflow.plans import identity_sql as sql
from tests.compare import assert_same

CASES = [
    ("access_users_scan", idn.access_users_scan, sql.ACCESS_USERS_SCAN),
    ("access_credentials_scan", idn.access_credentials_scan, sql.ACCESS_CREDENTIALS_SCAN),
    ("access_users_page", idn.access_users_page, sql.ACCESS_USERS_PAGE),
    ("latest_card_per_email", idn.latest_card_per_email, sql.LATEST_CARD_PER_EMAIL),
    ("card_sync_directory", idn.card_sync_directory, sql.CARD_SYNC_DIRECTORY),
    ("card_sync_directory_misses", idn.card_sync_directory_misses, sql.CARD_SYNC_DIRECTORY_MISSES),
    ("card_sync_prox_id", idn.card_sync_prox_id, sql.CARD_SYNC_PROX_ID),
    ("card_sync", idn.card_sync, sql.CARD_SYNC),
    ("blank_external_ids", idn.blank_external_ids, sql.BLANK_EXTERNAL_IDS),
    ("card_revoke", idn.card_revoke, sql.CARD_REVOKE),
    ("external_id_backfill", idn.external_id_backfill, sql.EXTERNAL_ID_BACKFILL),
    ("external_id_unmatched", idn.external_id_unmatched, sql.EXTERNAL_ID_UNMATCHED),
    ("duplicate_emails", idn.duplicate_emails, sql.DUPLICATE_EMAILS),
    ("identity_groups", idn.identity_groups, sql.IDENTITY_GROUPS),
    ("people_system_reconcile", idn.people_system_reconcile, sql.PEOPLE_SYSTEM_RECONCILE),
    ("request_outcomes", idn.request_outcomes, sql.REQUEST_OUTCOMES),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, name, query, ref):
    root = f"{data_dir}/{sf}"
    assert_same(query(spark, root), root, ref)


def test_provision_body_shape(spark, sf001):
    rows = idn.card_provision(spark, sf001).collect()
    assert rows
    for r in rows:
        body = json.loads(r["body"])
        assert list(body) == ["card", "credentialTypeId"]
        assert list(body["card"]) == ["fields", "cardFormatId", "isOutputEnabled"]
        assert body["card"]["fields"] == {"cardId": r["card_id"], "facilityCode": "12"}
        assert r["body"] == json.dumps(body, separators=(",", ":"), ensure_ascii=False)


def test_request_tables_have_stable_unique_keys(spark, sf001, tmp_path):
    from campusflow.sources.sinks import write_outbox
    for build in (idn.card_provision_requests, idn.card_revoke_requests, idn.external_id_backfill_requests):
        first = build(spark, sf001)
        rows = first.select("request_key", "method").collect()
        keys = [r["request_key"] for r in rows]
        assert len(keys) == len(set(keys)) and all(k and len(k) == 16 for k in keys)
        again = {r["request_key"] for r in build(spark, sf001).select("request_key").collect()}
        assert again == set(keys)
    path = write_outbox(idn.card_revoke_requests(spark, sf001), str(tmp_path / "revoke"))
    stored = spark.read.parquet(path)
    assert stored.count() == idn.card_revoke(spark, sf001).count()
    assert {r["method"] for r in stored.select("method").distinct().collect()} <= {"DELETE"}


def test_card_sync_writes_next_versions_without_new_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "sync")
    first = idn.write_card_sync(spark, sf001, out)
    second = idn.write_card_sync(spark, sf001, out)
    assert first["name_master"].endswith("/v=0") and second["name_master"].endswith("/v=1")
    people = spark.read.parquet(f"{sf001}/name_master.parquet")
    written = spark.read.parquet(first["name_master"])
    assert written.count() == people.count()
    assert written.select("id_num").distinct().count() == people.select("id_num").distinct().count()
    directory = spark.read.parquet(f"{sf001}/directory_users.parquet")
    assert spark.read.parquet(first["directory_users"]).count() == directory.count()
    assert set(first["attempted"]) <= {"directory_pager", "prox_id"}
    assert first["attempted"] == second["attempted"]


def _landed(root, folder):
    con = duckdb.connect()
    return con.execute(f"SELECT file_id, file_name, modified_at, content FROM '{root}/landed_files.parquet' "
                       "WHERE folder = ? ORDER BY file_id", [folder]).fetchall()


def _brute_card_rows(root):
    rows = []
    for _, name, _, content in _landed(root, "cards/incoming"):
        for rec in csv.DictReader(io.StringIO(content, newline="")):
            rows.append((name, rec["email"], rec["Card ID"], rec["Card Type"]))
    return rows


def _brute_users(root):
    best = {}
    for fid, _, modified, content in _landed(root, "api/users"):
        try:
            page = json.loads(content)
        except ValueError:
            continue
        for pos, rec in enumerate(page.get("data") or []):
            if rec is None:
                continue
            order = (modified, fid, pos)
            if rec["id"] not in best or order > best[rec["id"]][0]:
                best[rec["id"]] = (order, rec)
    return [rec for _, rec in best.values()]


def _key(email):
    k = (email or "").strip().lower()
    return k or None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_card_file_rows_match_python_csv(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    got = Counter(tuple(r) for r in idn.card_file_rows(spark, root).collect())
    assert got == Counter(_brute_card_rows(root))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_card_provision_pairs_match_python(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    accounts = {}
    for rec in _brute_users(root):
        email = (rec.get("identity") or {}).get("email")
        status = (rec.get("status") or "").rstrip().upper()
        if status == "A" and (email or "").strip().lower().endswith(idn.STUDENT_DOMAIN) and _key(email):
            accounts.setdefault(_key(email), []).append(rec["id"])
    want = Counter((uid, card) for _, email, card, _ in _brute_card_rows(root)
                   for uid in accounts.get(_key(email), []))
    got = Counter((r["user_id"], r["card_id"]) for r in idn.card_provision(spark, root).collect())
    assert got == want


def test_keyset_pages_walk_the_same_rows_as_offsets(spark, sf001):
    limit, after, walked = 7, None, []
    while True:
        page = [tuple(r) for r in idn.access_users_page_after(spark, sf001, after, limit).collect()]
        walked.extend(page)
        if len(page) < limit:
            break
        after = page[-1][0]
    users = idn.access_users_scan(spark, sf001)
    total = users.filter("status = 'A' AND external_id IS NULL").count()
    assert len(walked) == total > limit
    everything = [tuple(r) for r in idn.access_users_page(spark, sf001, 0, total).collect()]
    assert walked == everything
    second = [tuple(r) for r in idn.access_users_page(spark, sf001, limit, limit).collect()]
    assert second == walked[limit:2 * limit]
