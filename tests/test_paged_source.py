"""The paged JSON source: every record once, few requests for planning, and reruns after a failure."""

import json
import os

import pytest

from tessera.session import fresh_path
from tessera.sources.landing import land_once
from tessera.sources.paged_source import count_pages, read_paged_json


@pytest.mark.parametrize("full", [0, 1, 2, 3, 7, 8, 100, 1000])
def test_the_last_page_is_found_in_few_looks(full):
    looks = []
    assert count_pages(lambda page: looks.append(page) or page < full) == full + 1
    assert len(looks) <= 2 * full.bit_length() + 2


def service(records, log=None, broken=None):
    """A made-up service; ``broken`` is a file whose presence makes one page fail."""
    def fetch(limit, offset):
        if broken and offset == 2 * limit and os.path.exists(broken):
            return '{"error": "made-up failure"}'
        return json.dumps(records[offset:offset + limit])
    return fetch


@pytest.mark.parametrize("n", [0, 1, 9, 10, 11, 95])
def test_every_record_is_read_once(spark, n):
    records = [{"id": k, "pay": k if k % 2 else k / 2, "name": None if k % 5 == 0 else f"ñ{k}", "unknown": 1} for k in range(n)]
    rows = read_paged_json(spark, service(records), "id long, pay double, name string, absent string", 10).orderBy("page_no", "record_no").collect()
    assert [(r.page_no, r.record_no, r.id, r.pay, r.name, r.absent) for r in rows] == [
        (k // 10, k % 10, k, float(r["pay"]), r["name"], None) for k, r in enumerate(records)]


def test_a_failed_read_lands_nothing_and_a_rerun_everything(spark, tmp_path):
    broken, folder = tmp_path / "broken", fresh_path(spark, "paged_source_test")
    records = [{"id": k} for k in range(35)]
    fetch = service(records, broken=str(broken))
    source = read_paged_json(spark, fetch, "id long", 10)
    source.count()  # planned while the service worked
    broken.touch()
    with pytest.raises(Exception, match="not a JSON array"):
        land_once(read_paged_json(spark, fetch, "id long", 10), folder)
    broken.unlink()
    landed, written = land_once(read_paged_json(spark, fetch, "id long", 10), folder)
    assert written and sorted(r.id for r in landed.collect()) == list(range(35))
    assert not land_once(source, folder)[1]
