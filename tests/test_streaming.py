"""Streaming jobs equal their batch counterparts, across batches and a restart."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskweave.operators import quality, scoring
from riskweave.operators.cleaning import cleaned_rows
from riskweave.plans import streams
from riskweave.streaming import jobs as sj
from riskweave.streaming import tables as st


@pytest.fixture(scope="module")
def feed(data_root, tmp_path_factory):
    """The odd incident table as six arrival files, repeats of early rows re-sent last."""
    table = pq.read_table(os.path.join(data_root, "odd", "incidents.parquet"))
    table = table.sort_by("received_at")
    n = table.num_rows
    root = tmp_path_factory.mktemp("feed")
    parts = [table.slice(i * n // 5, (i + 1) * n // 5 - i * n // 5) for i in range(5)]
    parts.append(table.slice(0, 50))
    paths = []
    for i, part in enumerate(parts):
        p = root / f"part-{i:02d}.parquet"
        pq.write_table(part, p)
        paths.append(p)
    return root, paths, table


def _staged(tmp_path, paths, upto):
    src = tmp_path / "src"
    src.mkdir(exist_ok=True)
    for p in paths[:upto]:
        target = src / p.name
        if not target.exists():
            os.link(p, target)
    return str(src)


def _all_rows(spark, feed):
    root, _, _ = feed
    return spark.read.parquet(str(root))


def test_stream_index_equals_batch_after_restart(spark, feed, tmp_path):
    _, paths, _ = feed
    out, ck = str(tmp_path / "index"), str(tmp_path / "ck")
    src = _staged(tmp_path, paths, 3)
    sj.stream_safety_index(sj.incident_stream(spark, src, max_files_per_trigger=1), out, ck).awaitTermination()
    assert len(st.committed_batches(spark, out)) == 3
    src = _staged(tmp_path, paths, len(paths))
    query = sj.stream_safety_index(sj.incident_stream(spark, src, max_files_per_trigger=1), out, ck)
    query.awaitTermination()
    assert all("rocksdbPutCount" in s["customMetrics"] for s in query.lastProgress["stateOperators"])
    assert "RocksDB" not in spark.conf.get(sj.STATE_STORE)  # the session keeps its own setting
    got = [tuple(r) for r in scoring.ranked_index(st.read_snapshot(spark, out)).collect()]
    want = [tuple(r) for r in scoring.safety_index(_all_rows(spark, feed)).collect()]
    assert got == want


def test_stream_totals_and_latency(spark, feed, tmp_path):
    _, paths, _ = feed
    src = _staged(tmp_path, paths, len(paths))
    sj.stream_country_totals(sj.incident_stream(spark, src, max_files_per_trigger=2),
                             str(tmp_path / "t"), str(tmp_path / "ck1")).awaitTermination()
    sj.stream_feed_latency(sj.incident_stream(spark, src, max_files_per_trigger=2),
                           str(tmp_path / "l"), str(tmp_path / "ck2")).awaitTermination()
    raw = _all_rows(spark, feed)
    from riskweave.operators.canonical import valid_incidents
    want_t = sorted(tuple(r) for r in scoring.country_totals(valid_incidents(raw)).collect())
    assert sorted(tuple(r) for r in st.read_snapshot(spark, str(tmp_path / "t")).collect()) == want_t
    want_l = sorted(tuple(r) for r in quality.feed_latency_report(raw).collect())
    assert sorted(tuple(r) for r in st.read_snapshot(spark, str(tmp_path / "l")).collect()) == want_l


def test_stream_clean_appends_each_distinct_row_once(spark, feed, tmp_path):
    _, paths, _ = feed
    out, ck = str(tmp_path / "clean"), str(tmp_path / "ck")
    src = _staged(tmp_path, paths, 2)
    sj.stream_clean_incidents(sj.incident_stream(spark, src, max_files_per_trigger=1), out, ck).awaitTermination()
    src = _staged(tmp_path, paths, len(paths))
    sj.stream_clean_incidents(sj.incident_stream(spark, src, max_files_per_trigger=1), out, ck).awaitTermination()
    got = spark.read.parquet(out)
    raw = _all_rows(spark, feed)
    want = cleaned_rows(raw).distinct().drop("summary", "addnotes", "scite1", "scite2", "scite3",
                                             "motive", "propcomment", "weapdetail")
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_upsert_keeps_latest_version(spark, feed, tmp_path):
    _, paths, _ = feed
    src = _staged(tmp_path, list(reversed(paths)), len(paths))
    out, ck = str(tmp_path / "u"), str(tmp_path / "ck")
    sj.stream_upsert_incidents(sj.incident_stream(spark, src, max_files_per_trigger=1), out, ck).awaitTermination()
    got = st.read_changes(spark, out, ["eventid"])
    want = quality.latest_incident_versions(_all_rows(spark, feed))
    cols = ["eventid", "receivedAt", "versions"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_stream_hourly_arrivals(spark, feed, tmp_path):
    _, paths, table = feed
    src = _staged(tmp_path, paths[:5], 5)
    late, counts = sj.stream_hourly_arrivals(sj.incident_stream(spark, src, max_files_per_trigger=1),
                                             str(tmp_path / "c"), str(tmp_path / "late"), str(tmp_path / "ck"))
    late.awaitTermination()
    counts.awaitTermination()
    rows = sj.hourly_counts(spark, str(tmp_path / "c")).collect()
    assert len(rows) == len({(r[0], r[1]) for r in rows})
    assert 0 < sj.hourly_counts(spark, str(tmp_path / "c"), closed_after_hours=24).count() < len(rows)
    got = {(r[0], r[1]): r[2] for r in rows}
    want = collections.Counter()
    n_late = 0
    for r in table.to_pylist():
        if r["received_at"] - r["reported_at"] > dt.timedelta(hours=24):
            n_late += 1
            continue
        region = (r["region_txt"] or "").strip("".join(chr(i) for i in range(33))) or "Unknown"
        want[(r["reported_at"].replace(minute=0, second=0, microsecond=0), region)] += 1
    got = {(k[0].replace(tzinfo=dt.timezone.utc) if k[0].tzinfo is None else k[0], k[1]): v for k, v in got.items()}
    assert got == dict(want)
    assert spark.read.parquet(str(tmp_path / "late")).count() == n_late


def test_registered_stream_queries_run(spark, small_dir):
    idx = streams.stream_safety_index(spark, small_dir)
    assert [tuple(r) for r in idx.collect()] == [tuple(r) for r in scoring.safety_index(
        spark.read.parquet(small_dir + "/incidents.parquet")).collect()]
    assert streams.stream_hourly_arrivals(spark, small_dir).count() > 0


def test_stream_hourly_arrivals_resume(spark, feed, tmp_path):
    _, paths, table = feed
    out, late_dir, ck = str(tmp_path / "c"), str(tmp_path / "late"), str(tmp_path / "ck")
    for upto in (3, 5):
        src = _staged(tmp_path, paths[:5], upto)
        for q in sj.stream_hourly_arrivals(sj.incident_stream(spark, src, max_files_per_trigger=1), out, late_dir, ck):
            q.awaitTermination()
    rows = sj.hourly_counts(spark, out).collect()
    assert len(rows) == len({(r[0], r[1]) for r in rows})
    on_time = [r for r in table.to_pylist() if r["received_at"] - r["reported_at"] <= dt.timedelta(hours=24)]
    assert sum(r[2] for r in rows) == len(on_time)
    assert spark.read.parquet(late_dir).count() == table.num_rows - len(on_time)


def test_registered_stream_over_a_feed_folder(spark, feed, tmp_path):
    _, paths, _ = feed
    src = _staged(tmp_path, paths, len(paths))
    got = [tuple(r) for r in streams.stream_safety_index(spark, src, glob="*.parquet").collect()]
    assert got == [tuple(r) for r in scoring.safety_index(_all_rows(spark, feed)).collect()]


def test_stream_index_band_alerts(spark, feed, tmp_path):
    _, paths, _ = feed
    src = _staged(tmp_path, paths, len(paths))
    out, alerts = str(tmp_path / "index"), str(tmp_path / "alerts")
    sj.stream_safety_index(sj.incident_stream(spark, src, max_files_per_trigger=1), out, str(tmp_path / "ck"),
                           alerts_dir=alerts).awaitTermination()
    ids = st.committed_batches(spark, out)
    snaps = {i: {r["country"]: r["riskLevel"] for r in spark.read.parquet(st.batch_path(out, i)).collect()}
             for i in ids}
    want = set()
    for a, b in zip(ids, ids[1:]):
        want |= {(c, b, snaps[a][c], band) for c, band in snaps[b].items() if c in snaps[a] and snaps[a][c] != band}
    got = {tuple(r)[:4] for r in st.read_batches(spark, alerts).collect()} if want else set()
    assert len(ids) == len(paths) and got == want and want


def test_band_alerts_resume_between_days(spark, data_root, tmp_path):
    table = pq.read_table(os.path.join(data_root, "odd", "incidents.parquet"))
    day = [t.date() for t in table["received_at"].to_pylist()]
    middle = sorted(day)[len(day) // 2]
    src = tmp_path / "src"
    src.mkdir()
    for part in (True, False):  # rows within each part keep the table's order, and come in several files
        rows = table.filter([(d < middle) == part for d in day])
        for i in range(3):
            pq.write_table(rows.take(list(range(i, rows.num_rows, 3))), src / f"{part}-{i}.parquet")
        sj.stream_band_alerts(sj.incident_stream(spark, str(src)), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = sorted(map(tuple, st.read_batches(spark, str(tmp_path / "out/alerts")).collect()))
    raw = spark.read.parquet(os.path.join(data_root, "odd", "incidents.parquet"))
    for d in sorted(set(day))[::60] + [max(day)]:  # the index over all rows received so far, on some days
        so_far = raw.where(F.unix_micros("received_at") < F.lit(int((dt.datetime(d.year, d.month, d.day) - dt.datetime(1970, 1, 1)).total_seconds() + 86400) * 10**6))
        index = {r["country"]: r["riskLevel"] for r in scoring.safety_index(so_far).collect()}
        published = {}
        for when, country, before, after, _ in got:
            if when <= d:
                assert published.get(country) == before != after
                published[country] = after
        assert published == index
    again = streams.stream_band_alerts(spark, os.path.join(data_root, "odd"))
    assert sorted(map(tuple, again.collect())) == got
