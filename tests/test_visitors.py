"""Visitor queries against plain versions, with one user holding a third of the views."""

import datetime
import random
from collections import Counter, defaultdict

import pytest

from clicktally.operators import shared_counts
from clicktally.plans import visitors
from clicktally.sources.tables import PAGE_VIEW_SCHEMA

START = datetime.datetime(2025, 5, 28, tzinfo=datetime.timezone.utc)
PAUSE = datetime.timedelta(minutes=30)


@pytest.fixture(scope="module")
def views():
    """Made-up views: ties, exact repeats, pauses of exactly 30 minutes, a busy user, days without views."""
    draw = random.Random(11)
    rows = []
    for i in range(1500):
        user = 1 if i % 3 == 0 else draw.randrange(2, 12)
        minutes = draw.choice([draw.randrange(300), draw.randrange(5) * 1440 * 2 + draw.randrange(120), draw.randrange(40) * 30])
        rows.append((user, draw.choice("AB"), draw.choice(["p", "q", "é", "r?x=1"]), START + datetime.timedelta(minutes=minutes)))
    rows += rows[:50] + [rows[0]] * 200
    return rows


@pytest.fixture(scope="module")
def root(spark, views, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("views"))
    spark.createDataFrame([(*r, r[3].date()) for r in views], PAGE_VIEW_SCHEMA).repartition(5).write.parquet(f"{folder}/page_view_history.parquet")
    return folder


def sessions_of(views):
    per_user = defaultdict(list)
    for user, _, page, at in sorted(views, key=lambda r: (r[0], r[3], r[2])):
        if not per_user[user] or at - per_user[user][-1][-1][0] > PAUSE:
            per_user[user].append([])
        per_user[user][-1].append((at, page))
    return [(user, s) for user, found in per_user.items() for s in found]


def naive(t):
    return t.replace(tzinfo=None)


def test_user_sessions(spark, views, root):
    expected = [(u, naive(s[0][0]), naive(s[-1][0]), len(s), len({p for _, p in s}), s[0][1], s[-1][1]) for u, s in sessions_of(views)]
    assert sorted(map(tuple, visitors.user_sessions(spark, root).collect())) == sorted(expected)


def test_page_transitions(spark, views, root):
    steps, users = Counter(), defaultdict(set)
    for user, s in sessions_of(views):
        for (_, page), after in zip(s, [*s[1:], (None, None)]):
            steps[page, after[1]] += 1
            users[page, after[1]].add(user)
    total = Counter()
    for (page, _), n in steps.items():
        total[page] += n
    found = {(r.from_page, r.to_page): (r.transitions, r.users, round(r.share, 12)) for r in visitors.page_transitions(spark, root).collect()}
    assert found == {k: (n, len(users[k]), round(n / total[k[0]], 12)) for k, n in steps.items()}
    assert total == Counter(page for _, _, page, _ in views)


def test_user_retention(spark, views, root):
    days = defaultdict(set)
    for user, _, _, at in views:
        days[user].add(at.date())
    found = Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    rows = visitors.user_retention(spark, root).collect()
    assert {(r.cohort_day, r.day_number): (r.users, r.cohort_size) for r in rows} == {k: (n, found[k[0], 0]) for k, n in found.items()}


def test_postcode_surges(spark, views, root):
    hours = Counter((code, naive(at).replace(minute=0)) for _, code, _, at in views)
    first = min(naive(at) for *_, at in views).date()
    found = visitors.postcode_surges(spark, root).collect()
    assert {(r.postCode, r.hour): r.views for r in found} == hours and len(found) == len(hours)
    for r in found:
        age = (r.hour.date() - first).days
        usual = sum(hours[r.postCode, r.hour - datetime.timedelta(days=d)] for d in range(1, age + 1)) / age if age else None
        assert (r.usual, r.surge) == (usual, r.views / usual if usual else None)


@pytest.mark.parametrize("tile_groups,tile_rows,pairs", [(1024, 1 << 20, 1 << 22), (7, 60, 50)])
def test_shared_members_match_a_plain_count(spark, monkeypatch, tile_groups, tile_rows, pairs):
    monkeypatch.setattr(shared_counts, "PAIRS", pairs)
    draw = random.Random(5)
    rows = [(f"g{draw.randrange(40)}", draw.randrange(30)) for _ in range(300)]
    rows += [(f"g{i}", 99) for i in range(40)] + rows[:20] + [(None, 1), ("g1", None)]  # one member of every group
    members = defaultdict(set)
    for group, member in rows:
        if group and member is not None:
            members[group].add(member)
    sizes, found = shared_counts.shared_members(spark.createDataFrame(rows, "group string, member int"), tile_groups, tile_rows)
    assert {r.group: r.members for r in sizes.collect()} == {g: len(m) for g, m in members.items()}
    expected = {(a, b): len(members[a] & members[b]) for a in members for b in members if a < b and members[a] & members[b]}
    found = found.collect()
    assert {(r.a, r.b): r.shared for r in found} == expected and len(found) == len(expected)
    assert shared_counts.shared_members(spark.createDataFrame([], "group string, member int"))[1].count() == 0
