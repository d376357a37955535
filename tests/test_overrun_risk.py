"""The overrun risk ranks and is calibrated, and looks neither ahead nor at how works ended."""

import pytest
from pyspark.sql import functions as F

from kerbwise import jobs
from kerbwise.sources.tables import Tables

from .builders import event, write_tables
from .conftest import data_dir


def _risks(spark, root, **month):
    return {r.permit_reference_number: (r.overran, r.overrun_risk) for r in jobs.overrun_risk(spark, root, **month).collect()}


def test_risk_ranks_overruns_and_is_calibrated(spark):
    rows = [v for v in _risks(spark, data_dir("sf0.1")).values() if v[0] is not None]
    late, fine = [r for o, r in rows if o], [r for o, r in rows if not o]
    assert len(late) >= 20
    pairs = sum((a > b) + (a == b) / 2 for a in late for b in fine)
    assert pairs >= 0.85 * len(late) * len(fine)
    assert abs(sum(late + fine) / len(rows) - len(late) / len(rows)) <= 0.05


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_ends_of_the_month_change_no_risk(spark, tmp_path, sample):
    root = data_dir(sample)
    risks = _risks(spark, root)
    assert risks and all(0 <= risk <= 1 for _, risk in risks.values())
    this_month = (F.col("year") == 2025) & (F.col("month") >= 6)
    changed = F.when(this_month, F.lit("2030-01-01T00:00:00.000Z")).otherwise(F.col("actual_end_date_time"))
    Tables(spark, root).permit_events.withColumn("actual_end_date_time", changed).write.parquet(f"{tmp_path}/permit_events.parquet")
    for name in ("streets", "property_links", "organisations"):
        Tables(spark, root).table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    after = _risks(spark, str(tmp_path))
    assert {k: r for k, (_, r) in after.items()} == pytest.approx({k: r for k, (_, r) in risks.items()})


def test_first_month_and_unknown_dates(spark, tmp_path):
    def works(n, **fields):
        return event(event_reference=n, permit_reference_number=f"P{n}", highway_authority="X", **fields)

    done = {"event_type": "WORK_STOP", "work_status_ref": "completed"}
    events = [
        works(1, **done, proposed_end_date="2025-06-05", actual_end_date_time="2025-06-06T00:30:00.000Z"),
        works(2, **done, proposed_end_date="2025-06-05", actual_end_date_time="soon"),
        works(3, **done, proposed_end_date="5 June", actual_end_date_time="2025-06-06T00:30:00.000Z"),
        works(4, event_type="WORK_START", work_status_ref="in_progress", proposed_end_date="2025-06-05",
              actual_end_date_time="2025-06-06T00:30:00.000Z"),
    ]
    risks = _risks(spark, write_tables(spark, str(tmp_path), events=events))
    assert risks == {"P1": (True, pytest.approx(0.5)), "P2": (None, pytest.approx(0.5)), "P4": (None, pytest.approx(0.5))}
