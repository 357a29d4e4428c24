import random
from datetime import datetime, timedelta

from pmqc.llm.url_filter import ACTIONS, intervals, judge_captures

CAPTURES = "page_id long, url string, fetched_at timestamp, host string, action int"
ENTRIES = "host string, action string, changed_at timestamp"
DAY = datetime(2023, 1, 1)


def brute_force(host, at, entries):
    """Replay all changes up to ``at`` for the host and its parents, the longest first."""
    while host and at:
        past = [(t, ACTIONS.index(a)) for h, a, t in entries if h and h.lower() == host and t and t <= at and a in ACTIONS]
        if past and ACTIONS[max(past)[1]] != "remove":
            return host, ACTIONS[max(past)[1]]
        host = host.partition(".")[2]
        if "." not in host:
            break
    return None, None


def test_every_capture_meets_the_list_of_its_time(spark):
    rnd = random.Random(1)
    hosts = ["a.org", "b.a.org", "c.b.a.org", "x.net", "y.x.net", "lonely.com"]
    day = lambda: DAY + timedelta(days=rnd.randrange(30))
    entries = [(rnd.choice(hosts[:-1]), rnd.choice(ACTIONS), day()) for _ in range(60)]
    entries += [entries[0], ("A.org", "block", DAY), (None, "block", DAY), ("a.org", None, DAY), ("a.org", "block", None), ("a.org", "burn", DAY)]
    rows = [(i, f"https://u@{h.upper()}:80/p?q=http://a.org", day(), h) for i, h in enumerate(hosts * 50)]
    rows += [(900, None, DAY, None), (901, "no url", DAY, None), (902, "http://a.org", None, "a.org"), (None, "http://a.org./", day(), "a.org"), rows[0]]
    got = judge_captures(spark.createDataFrame([(*r, 1) for r in rows], CAPTURES), spark.createDataFrame(entries, ENTRIES)).collect()
    want = []
    for i, _, at, h in rows:
        entry, action = brute_force(h, at, entries)
        want.append((i, entry, action, action != "block"))
    assert sorted(((r.page_id, r.entry, r.action, r.allowed) for r in got), key=repr) == sorted(want, key=repr)


def test_intervals_meet_and_empty_tables(spark):
    entries = spark.createDataFrame([("a.org", "block", DAY), ("a.org", "remove", DAY + timedelta(days=3))], ENTRIES)
    assert {tuple(r) for r in intervals(entries).collect()} == {("a.org", "block", DAY, DAY + timedelta(days=3)), ("a.org", "remove", DAY + timedelta(days=3), None)}
    captures = spark.createDataFrame([(1, "http://a.org", DAY, "", 0)], CAPTURES)
    assert judge_captures(captures, entries.limit(0)).where("allowed").count() == 1
    assert judge_captures(captures.limit(0), entries).count() == 0
