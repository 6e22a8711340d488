"""Erasing users from both stores; all users and messages here are made up for the test."""

import datetime

import pytest

from clicktally.plans import erasure
from clicktally.sources.tables import PAGE_VIEW_SCHEMA

NAMING_7 = ['{"userId":7,"postcode":"A"}', "{'user_id' : '7'}", '"userId":7', '{"userId":12} {"userId": "7"']
OTHERS = ['{"userId":70}', '{"userId":17}', '{"userid":7}', '{"userId":-7}', '{"page":7}', "", "userId:7", '{"userId":"x7"}', None]


def _day(n):
    return datetime.date(2025, 5, n)


@pytest.fixture
def stores(spark, tmp_path):
    views = [(user, "A", f"p{i}", datetime.datetime(2025, 5, day), _day(day)) for day, users in
             {1: [7, 8, 7, None], 2: [7, 7], 3: [8, 9]}.items() for i, user in enumerate(users)] + [(7, "A", "p", None, None)]
    spark.createDataFrame(views, PAGE_VIEW_SCHEMA).write.partitionBy("timestamp_day").parquet(f"{tmp_path}/page_view")
    files = {"day=01/a": NAMING_7 + OTHERS, "day=01/b": OTHERS, "day=02/c": NAMING_7, "day=03/d": OTHERS, "day=04/e": NAMING_7, "day=04/.f": NAMING_7}
    lines = [(f"raw/year=2025/month=05/{name}", sum(len(x or "") + 1 for x in texts), i, text)
             for name, texts in files.items() for i, text in enumerate(texts)]
    erasure.store_archive(spark.createDataFrame(lines, "path string, file_size long, line_no int, line string"), f"{tmp_path}/archive")
    return tmp_path


def _files(path):
    return {str(p.relative_to(path)): p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


def _run(spark, stores, name):
    users = spark.createDataFrame([(7,), (7,), (1000,), (None,)], "userId int")
    found = erasure.erase_users(spark, users, f"{stores}/page_view", f"{stores}/archive", f"{stores}/{name}")
    return {(r.store, r.day): (r.erased, r.kept) for r in found.collect()}


def _check_what_is_left(spark, stores):
    views = spark.read.parquet(f"{stores}/page_view").collect()
    assert sorted((str(r.timestamp_day), str(r.userId)) for r in views) == [
        ("2025-05-01", "8"), ("2025-05-01", "None"), ("2025-05-03", "8"), ("2025-05-03", "9")]
    left = {}
    for r in spark.read.parquet(f"{stores}/archive").orderBy("path", "line_no").collect():
        left.setdefault(r.path[-4:], []).append(r.line)
        assert r.path.endswith(".f") or r.file_size == sum(len(x or "") + 1 for x in OTHERS)
    assert left == {"01/a": OTHERS, "01/b": OTHERS, "03/d": OTHERS, "4/.f": NAMING_7}


def test_only_what_names_a_user_goes_and_a_second_run_changes_nothing(spark, stores):
    before = _files(stores)
    n, m = len(NAMING_7), len(OTHERS)
    assert _run(spark, stores, "first") == {
        ("page_view", _day(1)): (2, 2), ("page_view", _day(2)): (2, 0), ("page_view", _day(3)): (0, 2), ("page_view", None): (1, 0),
        ("archive", _day(1)): (n, 2 * m), ("archive", _day(2)): (n, 0), ("archive", _day(3)): (0, m), ("archive", _day(4)): (n, 0)}
    _check_what_is_left(spark, stores)
    after = _files(stores)
    untouched = [f for f in before if "2025-05-03" in f or "day=3" in f]
    assert untouched and all(after[f] == before[f] for f in untouched)
    assert all(erased == 0 for erased, _ in _run(spark, stores, "second").values())
    assert {f: t for f, t in _files(stores).items() if not f.startswith("second")} == after


def test_a_stopped_run_goes_on(spark, stores, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError):
            _run(spark, stores, "run")
    assert _run(spark, stores, "run")["page_view", _day(1)] == (2, 2)
    _check_what_is_left(spark, stores)
