"""Refreshing a landed table: what changed is landed again, the rest stays, and a stopped run does no harm."""

import os

import pytest

from tessera.session import fresh_path
from tessera.sources import refresh

ROWS = "year int, name string, pay double, note string"
OLD = [(2020, "a", 1.0, None), (2020, "a", 1.0, None), (2020, "b", None, "x"), (2021, "c", float("nan"), None), (2022, "d", 2.0, "x"), (None, "e", 3.0, None)]


def files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names}


def statuses(report):
    return {r.year: (r.row_count, r.status) for r in report.collect()}


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_only_changes_are_landed(spark):
    folder, land = fresh_path(spark, "refresh_test"), lambda rows: spark.createDataFrame(rows, ROWS).repartition(3)
    assert refresh.read_landed(spark, folder) is None
    assert statuses(refresh.refresh_landing(land(OLD), folder, "year")) == {2020: (3, "new"), 2021: (1, "new"), 2022: (1, "new"), None: (1, "new")}
    before = files(folder)
    assert {s for _, s in statuses(refresh.refresh_landing(land(OLD[::-1]), folder, "year")).values()} == {"unchanged"}
    assert files(folder) == before

    # A repeat less, a value in another column, a year less, and a new year.
    new = [*OLD[1:4], (None, "e", 3.0, ""), (2023, "f", 1.0, None)]
    assert statuses(refresh.refresh_landing(land(new), folder, "year")) == {2020: (2, "changed"), 2021: (1, "unchanged"), None: (1, "changed"), 2023: (1, "new")}
    assert same(refresh.read_landed(spark, folder), land(new)) and before < files(folder)
    refresh.refresh_landing(land(new[:-1]), folder, "year")
    assert same(refresh.read_landed(spark, folder), land(new[:-1]))


def test_a_null_in_another_column_is_a_change(spark):
    folder, land = fresh_path(spark, "refresh_test"), lambda row: spark.createDataFrame([row], ROWS)
    refresh.refresh_landing(land((2020, "x", 1.0, None)), folder, "year")
    assert statuses(refresh.refresh_landing(land((2020, None, 1.0, "x")), folder, "year")) == {2020: (1, "changed")}


def test_a_stopped_run_is_done_again(spark, monkeypatch):
    folder, table = fresh_path(spark, "refresh_test"), spark.createDataFrame(OLD, ROWS)
    refresh.refresh_landing(table.where("year = 2020"), folder, "year")
    with monkeypatch.context() as patch:  # stops after the data and before the snapshot
        patch.setattr(refresh.F, "concat", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_landing(table, folder, "year")
    assert refresh.read_landed(spark, folder).count() == 3
    assert statuses(refresh.refresh_landing(table, folder, "year"))[2020] == (3, "unchanged")
    assert same(refresh.read_landed(spark, folder), table)
