import os
import time

import pytest

from ledgerline.plans.refresh import refresh_all
from ledgerline.sources import ingest

HEADER = "branch_code,branch_name,city,state,region"


def land(folder, name, header, row, days_ago=0):
    """A landed file made up for the test."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(f"{header}\n{row}\n")
    os.utime(folder / name, (time.time() - 86_400 * days_ago,) * 2)


def test_late_and_oddly_named_files_arrive(spark, tmp_path):
    where = ingest.FeedLocations(*(str(tmp_path / x) for x in ("in", "raw", "state")))
    land(tmp_path / "in", "first.csv", HEADER, "BR1,One,A,B,north")
    ingest.ingest_feed(spark, "branches", where)
    land(tmp_path / "in", "late one+two.csv", HEADER, "BR2,Two,A,B,south", days_ago=10)
    land(tmp_path / "in", "notes.csv", HEADER + ",note,note", "BR3,Three,A,B,east,x,y")
    ingest.ingest_feed(spark, "branches", where)
    rows = ingest.read_raw_table(spark, "branches", where.table).collect()
    assert {(r["branch_code"], r["file_name"], r["_rescued"]) for r in rows} == {
        ("BR1", "first.csv", None), ("BR2", "late one+two.csv", None), ("BR3", "notes.csv", '{"note":"x","_c6":"y"}')}


def test_nothing_is_published_when_a_feed_fails(spark, tmp_path, monkeypatch):
    land(tmp_path / "in" / "branches", "a.csv", HEADER, "BR1,One,A,B,north")

    def broken(*_, **__):
        raise ValueError("unreadable")

    monkeypatch.setattr(ingest, "ingest_feed", broken)
    with pytest.raises(RuntimeError, match="branches: unreadable"):
        refresh_all(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "gold").exists()
