"""A collection that stops goes on from what has landed; the transports here are made up."""

import collections
import datetime as dt

import pytest

from skyfold import session
from skyfold.sources import resumable
from skyfold.sources.fetch import fetch_responses

STATUSES = [200, 404, 429, 503, None]


class Flaky:
    """Answers by request number: some always fail, those with an even number only the first time."""

    def fetch(self, request):
        n, sending = request["request_id"], request["sending"]
        return (200 if n % 2 == 0 and sending > 1 else STATUSES[n % 5]), f"{n}:{sending}", None


def planned(spark, n):
    return spark.range(n).selectExpr("id AS request_id", "'forecast' AS feed", "concat('https://example.invalid/', id) AS url")


def expected(n, most):
    again = STATUSES[n % 5] not in (200, 404)
    attempts = 1 if not again or most == 1 else 2 if n % 2 == 0 else most
    return attempts, 200 if attempts > 1 and n % 2 == 0 else STATUSES[n % 5]


@pytest.mark.parametrize("stop_after", [0, 2, 5])
def test_no_landed_request_is_sent_twice(spark, stop_after):
    root, sent = session.new_work_dir(spark, "test-collection"), []

    def stopping(pending, **options):
        if len(sent) == stop_after:
            raise OSError("the machine went away")
        sent.append(1)
        return fetch_responses(pending, **options)

    with pytest.raises(OSError):
        resumable.fetch_collection(spark, planned(spark, 40), Flaky(), root, wait=0.01, group_size=10, fetch=stopping)
    before = {(r.request_id, r.sending): r.fetched_at for r in resumable.landed_answers(spark, root).collect()}
    assert bool(before) == (stop_after > 0)
    answers = resumable.fetch_collection(spark, planned(spark, 40), Flaky(), root, wait=0.01, group_size=10)
    rows = answers.collect()
    after = collections.Counter((r.request_id, r.sending) for r in rows)
    assert set(after.values()) == {1}
    assert before.items() <= {(r.request_id, r.sending): r.fetched_at for r in rows}.items()
    got = {r.request_id: (r.attempts, r.status) for r in resumable.outcomes(answers).collect()}
    assert got == {n: expected(n, 3) for n in range(40)}


def test_waits_before_sending_again(spark):
    root = session.new_work_dir(spark, "test-waits")
    rows = resumable.fetch_collection(spark, planned(spark, 5), Flaky(), root, max_attempts=3, wait=0.5).collect()
    times = {(r.request_id, r.sending): r.fetched_at for r in rows}
    assert times[3, 2] - times[3, 1] >= dt.timedelta(seconds=0.5) and times[3, 3] - times[3, 2] >= dt.timedelta(seconds=1)


def test_nothing_to_fetch(spark):
    root = session.new_work_dir(spark, "test-empty")
    assert resumable.fetch_collection(spark, planned(spark, 0), Flaky(), root).count() == 0
