"""Visit reports and related trades against plain-Python versions, with one huge visit and account.

All events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.related_trades import related_trades
from tradepulse.operators.visits import claim_attribution, visit_account_stitching, visit_page_flow

SCHEMA = "event_id string, user struct<session_id:string,id:string,ip:string>, action string, url string, timestamp string, extra int"
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def made_up_events() -> list[dict]:
    rng = random.Random(8)
    events = []
    for i in range(4000):
        huge = i % 3 == 0
        visit = "huge" if huge else rng.choice(["a", "b", "c", "d", "e", None])
        user = rng.choice(["crawler", None, ""]) if huge else rng.choice([" 7 ", "7", "anonymous", "", None, "8"] if visit != "a" else ["9", None])
        section, trade = rng.choice(["find", "help", "", None]), rng.choice([f"t{rng.randint(0, 60 if huge else 6)}", "", None])
        url = "www.example.com" + "".join(f"/{part}" for part in itertools.takewhile(lambda x: x is not None, (section, trade, "x")))
        seconds = rng.choice([None, rng.randint(0, 200_000), 3600 * rng.randint(0, 9)])
        events.append({"event_id": str(i), "visit": visit, "user": user, "action": rng.choice(["claim", "quote_request", "scroll", None]),
                       "url": rng.choice([url, url, url, None]), "t": seconds})
    return events + events[:50]


@pytest.fixture(scope="module")
def events():
    return made_up_events()


@pytest.fixture(scope="module")
def table(spark, events):
    rows = []
    for e in events:
        time = None if e["t"] is None else (START + dt.timedelta(seconds=e["t"])).strftime("%d/%m/%Y %H:%M:%S")
        rows.append((e["event_id"], None if e["visit"] is None and e["user"] is None else (e["visit"], e["user"], None), e["action"], e["url"], time, 1))
    return spark.createDataFrame(rows, SCHEMA)


def part(event: dict, place: int) -> str | None:
    return dict(enumerate((event["url"] or "").split("/"))).get(place)


def account(event: dict) -> str | None:
    name = (event["user"] or "").strip(" ")
    return None if name in ("", "anonymous") else name


def is_search(event: dict) -> bool:
    return "/find/" in (event["url"] or "")


def test_stitching(events, table):
    known: dict[str | None, set] = {}
    for e in events:
        known.setdefault(e["visit"], set()).add(account(e))
    expected = Counter()
    for e in events:
        others = known[e["visit"]] - {None} if e["visit"] else set()
        found = account(e) or (min(others) if len(others) == 1 else None)
        expected[e["event_id"], e["visit"], e["user"], found, account(e) is None and found is not None] += 1
    assert Counter(map(tuple, visit_account_stitching(table).collect())) == expected


def test_page_flow(events, table):
    visits: dict[str, set] = {}
    for e in events:
        if e["visit"] and e["url"] is not None and e["t"] is not None:
            visits.setdefault(e["visit"], set()).add((e["t"], part(e, 1) or ""))
    expected = Counter()
    for rows in visits.values():
        steps = [None, *(section for section, _ in itertools.groupby(section for _, section in sorted(rows))), None]
        expected.update(zip(steps, steps[1:]))
    assert {(r.from_section, r.to_section): r.transitions for r in visit_page_flow(table).collect()} == expected


def test_claims(events, table):
    expected = Counter()
    for e in events:
        if e["action"] not in ("claim", "quote_request"):
            continue
        before = [(s["t"], part(s, 2)) for s in events if is_search(s) and s["visit"] and s["visit"] == e["visit"]
                  and None not in (s["t"], e["t"]) and s["t"] <= e["t"]]
        at = max((t for t, _ in before), default=None)
        trade = min((x for t, x in before if t == at and x is not None), default=None)
        expected[e["event_id"], e["visit"], e["t"], trade, at] += 1

    def seconds(time: dt.datetime | None) -> int | None:
        return None if time is None else int(time.timestamp() - START.timestamp())

    got = claim_attribution(table).collect()
    assert Counter((r.event_id, r.session_id, seconds(r.claimed_at), r.trade, seconds(r.searched_at)) for r in got) == expected


@pytest.mark.parametrize("piece_trades", [4, 500])
def test_related_trades(events, table, piece_trades):
    wanted: dict[str, set] = {}
    for e in events:
        if is_search(e) and account(e) and part(e, 2):
            wanted.setdefault(account(e), set()).add(part(e, 2))
    single = Counter(t for trades in wanted.values() for t in trades)
    both = Counter(pair for trades in wanted.values() for pair in itertools.combinations(sorted(trades), 2))
    expected = {(a, b): (single[a], single[b], n, pytest.approx(n * len(wanted) / single[a] / single[b])) for (a, b), n in both.items()}
    assert len(wanted["crawler"]) > 5 * 4  # several pieces of four
    assert {(r[0], r[1]): tuple(r)[2:] for r in related_trades(cleanse(table), piece_trades).collect()} == expected


def test_empty_table(table):
    none = table.where("false")
    assert not any(f(none).collect() for f in (visit_account_stitching, visit_page_flow, claim_attribution, lambda x: related_trades(cleanse(x))))
