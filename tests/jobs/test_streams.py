"""Check how streaming jobs recover from mid-batch failures and handle late-arriving rows."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from caseload.expected import build_expected_sql
from caseload.indicators import HOSPITAL_OCCUPANCY
from caseload.sources.tables import read_table
from caseload.streaming.alerts import OccupancyAlerts
from caseload.streaming.ingest import CasesIngest, stream_ingest_cases_files
from caseload.streaming.monitoring import FeedOutages, LoadCounts
from caseload.streaming.views import CountryDayOverview
from tests.support import assert_same_rows, to_multiset, query, inject_failure, table


def test_interrupted_backfill_resumes_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inject_failure(monkeypatch, CasesIngest, "write_batch", call_no=2, after=True)
    with pytest.raises(StreamingQueryException, match="Stop"):
        stream_ingest_cases_files(spark, awkward_dir, target=str(tmp_path))
    expected = query(awkward_dir, build_expected_sql("stream_ingest_cases_files"))
    for _ in range(2):
        counts = stream_ingest_cases_files(spark, awkward_dir, target=str(tmp_path))
        assert_same_rows(counts, expected)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends rows to a job's source, runs the job and returns its result."""

    def append_and_run(job, rows: list[dict]):
        (name,) = job.feeds
        table(spark, name, rows).coalesce(1).write.parquet(
            str(tmp_path / name), mode="append"
        )
        job.catch_up({name: str(tmp_path / name)})
        return job.result()

    return append_and_run


def occupancy(update_id: int, day: date, value: float, source: str = "s") -> dict:
    key = {
        "country": "A",
        "source": source,
        "indicator": HOSPITAL_OCCUPANCY,
        "date": day,
    }
    return dict(
        key, value=value, update_id=update_id, created_date=datetime(2021, 3, 1)
    )


def test_restating_previous_month_retracts_and_reraises_alert(spark, tmp_path, feed):
    job = OccupancyAlerts(spark, f"{tmp_path}/job")
    earlier = date(2020, 12, 28)
    later = date(2021, 1, 4)
    alerts = feed(job, [occupancy(1, earlier, 20), occupancy(2, later, 25)])
    assert to_multiset(alerts) == to_multiset([("A", "s", later, 25, 20)])
    assert feed(job, [occupancy(5, earlier, 21)]).isEmpty()
    assert to_multiset(
        job.alerts.read().select("reported_date", "stands")
    ) == to_multiset([(later, False)])
    reraised_alerts = feed(job, [occupancy(6, earlier, 10), occupancy(3, earlier, 99)])
    assert to_multiset(reraised_alerts) == to_multiset([("A", "s", later, 25, 10)])


def test_batch_reads_only_affected_alert_partitions(spark, tmp_path, feed):
    job = OccupancyAlerts(spark, f"{tmp_path}/job")
    feed(job, [occupancy(1, date(2020, 5, 1), 20), occupancy(2, date(2020, 5, 8), 30)])
    # Corrupt this file so that any attempt to read it fails.
    (corrupt_file,) = (tmp_path / "job/alerts/report_month=2020-05").glob("*.parquet")
    corrupt_file.write_text("not Parquet")
    feed(job, [occupancy(3, date(2020, 9, 1), 20), occupancy(4, date(2020, 9, 8), 40)])
    assert job.alerts.read(["2020-09"]).first().occupancy == 40


@pytest.mark.parametrize("kind", [OccupancyAlerts, LoadCounts])
def test_state_store_defaults_to_rocksdb(spark, tmp_path, feed, kind):
    feed(
        kind(spark, f"{tmp_path}/job"),
        [{"update_id": 1, "created_date": datetime(2021, 3, 1)}],
    )
    assert list((tmp_path / "job/progress/state").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_overview_recomputes_only_days_affected_by_batch(spark, tmp_path):
    job = CountryDayOverview(spark, str(tmp_path), compact_every=2)
    may_1, may_2 = date(2020, 5, 1), date(2020, 5, 2)
    batches = [
        [
            occupancy(1, may_1, 1),
            occupancy(2, may_2, 2),
            occupancy(3, may_2, 10, "other"),
        ],
        [occupancy(5, may_2, 3)],
        [occupancy(4, may_2, 99), occupancy(6, may_2, 20, "other")],
    ]
    for batch_id, rows in enumerate(batches):
        feeds = table(spark, "case_updates", []), table(spark, "hospital_updates", rows)
        job.write_batch(job.transform(*feeds), batch_id)
    stored = job.overview.read().select(
        "reported_date", "hospital_occupancy_count", "batch_id"
    )
    assert to_multiset(stored) == to_multiset([(may_1, 1, 0), (may_2, 23, 2)])


def test_late_row_splits_an_outage(spark, tmp_path, feed):
    start = datetime(2021, 3, 30, 6)

    def make_deliveries(*hours: float) -> list[dict]:
        return [
            {"country": "A", "created_date": start + timedelta(hours=h)} for h in hours
        ]

    job = FeedOutages(spark, f"{tmp_path}/job")
    assert to_multiset(
        feed(job, make_deliveries(-1, 0, 120.5)).select("silent_hours")
    ) == to_multiset([(120.5,)])
    assert to_multiset(feed(job, make_deliveries(48))) == to_multiset(
        [("A", start + timedelta(hours=48), start + timedelta(hours=120.5), 72.5)]
    )


def test_late_duplicate_update_is_counted_once(spark, tmp_path, feed):
    old = {"update_id": 1, "daily_count": -1, "created_date": datetime(2021, 3, 1)}
    new = {"update_id": 2, "created_date": datetime(2022, 3, 1)}
    job = LoadCounts(spark, f"{tmp_path}/job")
    feed(job, [old, new])
    counts = feed(job, [old, {**old, "update_id": 3}]).drop(
        "continent", "last_created_date"
    )
    assert to_multiset(counts) == to_multiset(
        [(date(2021, 3, 1), 2, 0, 2), (date(2022, 3, 1), 1, 1, 0)]
    )
