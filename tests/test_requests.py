"""Request states against plain Python, and the request book over several updates."""

import json
from collections import Counter, defaultdict

import pytest

from campusflow.plans import requests as rq

SUCCESS = {"card_post": 201, "user_patch": 200, "field_patch": 204}


def expected(texts):
    found, unread = defaultdict(list), 0
    for line in (line for text in texts for line in text.replace("\r\n", "\n").split("\n") if line.strip(" ")):
        try:
            r = json.loads(line)
            key, kind, code = r["request_key"], r["kind"], r["status_code"]
            assert type(key) is str and type(kind) is str and type(code) is int
            found[key, kind].append(code)
        except (ValueError, KeyError, TypeError, AssertionError):
            unread += 1
    def state(kind, codes):
        if kind == "credential_delete" or SUCCESS.get(kind) in codes:
            return "done"
        return "duplicate" if kind == "card_post" and 400 in codes else "failed"
    return Counter((key, kind, len(codes), state(kind, codes)) for (key, kind), codes in found.items()), unread


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_landed_responses(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    texts = [r.content for r in spark.read.parquet(f"{root}/landed_files.parquet").filter("folder = 'api/responses'").collect()]
    want, unread = expected(texts)
    assert want and Counter(map(tuple, rq.request_follow_up(spark, root).collect())) == want
    assert rq.response_rejects(spark, root).count() == unread


# Made-up responses, some of which cannot be read.
LINES = ['{"request_key":"a","kind":"card_post","status_code":400}', '{"request_key":"a","kind":"card_post","status_code":201}', '{"request_key":"b","kind":"card_post","status_code":400}',
         '{"request_key":"b","kind":"user_patch","status_code":500}', "  ", "{", "7", "[]", "null", '{"request_key":1,"kind":"x","status_code":1}', '{"request_key":"c","kind":null,"status_code":1}',
         '{"request_key":"c","kind":"x","status_code":"1"}', '{"request_key":"c","kind":"x","status_code":1.5}', '{"request_key":"c","kind":"x"}', '{"request_key":"","kind":"x","status_code":200}',
         '{"request_key":"d","kind":"credential_delete","status_code":500}', '{"request_key":"a","kind":"card_post","status_code":500}']


def landed(spark, lines):
    return spark.createDataFrame([(1, "api/responses", "\r\n".join(lines))], "file_id long, folder string, content string")


def test_odd_lines(spark):
    lines = rq.response_lines(landed(spark, LINES))
    want, unread = expected(["\n".join(LINES)])
    assert Counter(map(tuple, rq.settled(lines).collect())) == want
    reasons = Counter(r.reason for r in lines.collect())
    assert reasons.pop(None) == sum(n for _, _, n, _ in want) and reasons.total() == unread == 9


def test_a_finished_request_is_never_offered_again(spark, tmp_path):
    book = rq.RequestBook(spark, str(tmp_path))
    def requests(*keys):
        return spark.createDataFrame([(k, "POST", "card_post", 1, None, "{}") for k in keys], rq.BOOK.replace(", state string", ""))
    def responses(**codes):
        return rq.response_lines(landed(spark, [json.dumps({"request_key": k, "kind": "card_post", "status_code": c}) for k, c in codes.items()]))
    def offered():
        return sorted((r.request_key, r.state) for r in book.to_send().collect())
    assert offered() == []
    book.update(requests("a", "b", "c", "d", "d"), responses(a=201, b=500, z=201))
    assert offered() == [("b", "failed"), ("c", "waiting"), ("d", "waiting")]
    assert [r.request_key for r in book.unmatched(responses(a=201, z=201)).collect()] == ["z"]
    book.update(requests("a", "b", "e"), responses(a=500, b=201, c=400))
    assert offered() == [("d", "waiting"), ("e", "waiting")]
    assert book.read().count() == 5


def test_todays_requests_enter_the_book(spark, sf001, tmp_path):
    assert rq.follow_up_requests(spark, sf001, str(tmp_path)) == 1
    first = rq.RequestBook(spark, str(tmp_path)).read().count()
    assert first and rq.follow_up_requests(spark, sf001, str(tmp_path)) == 2
    assert rq.RequestBook(spark, str(tmp_path)).read().count() == first
