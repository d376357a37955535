"""Permit history, decision times and street occupation on small cases worked out by hand. All rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt

from kerbwise import jobs

from .builders import event, links_to, write_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_former_state_returns_as_a_new_version(spark, tmp_path):
    def at(hour, ref, status, **kw):
        return event(permit_reference_number="P", event_reference=ref, work_status_ref=status,
                     event_time=f"2025-06-01T{hour:02d}:00:00.000Z", **kw)

    events = [at(8, 1, "planned"), at(9, 2, "planned"), at(10, 3, "in_progress"), at(10, 4, None), at(11, 5, "planned", month=5),
              at(9, 2, "planned"), event(permit_reference_number="P", event_reference=6, event_time="soon")]
    found = jobs.permit_history(spark, write_tables(spark, str(tmp_path), events)).orderBy("valid_from").collect()
    assert [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.work_status_ref, r.events) for r in found] == [
        (8, 10, "planned", 2), (10, 11, None, 1), (11, None, "planned", 1)]


def test_only_grants_after_submission_count(spark, tmp_path):
    def step(permit, ref, kind, time, **kw):
        return event(permit_reference_number=permit, event_reference=ref, event_type=kind, highway_authority_swa_code="0540",
                     event_time=f"2025-{time}:00:00Z", **kw)

    events = [
        step("A", 1, "PERMIT_SUBMITTED", "05-31T23"), step("A", 2, "PERMIT_GRANTED", "05-31T20"),
        step("A", 3, "PERMIT_GRANTED", "06-01T01", is_deemed=" YES "), step("A", 4, "PERMIT_GRANTED", "06-02T01"),
        step("B", 5, "PERMIT_SUBMITTED", "05-01T00"), step("B", 6, "PERMIT_GRANTED", "05-01T05", is_deemed="No"),
        step("C", 7, "PERMIT_SUBMITTED", "05-01T00"), step("D", 8, "PERMIT_GRANTED", "05-01T00"),
    ]
    found = jobs.permit_decision_times(spark, write_tables(spark, str(tmp_path), events))
    assert _rows(found) == [(540, 2025, 5, 3, 2, 1, 3.5)]


def test_shared_days_count_for_both_authorities(spark, tmp_path):
    def works(permit, authority, usrn, first, last):
        return event(permit_reference_number=permit, event_reference=len(permit), highway_authority_swa_code=authority, usrn=usrn,
                     actual_start_date_time=f"2025-{first}T10:00:00Z", actual_end_date_time=last and f"2025-{last}T09:00:00Z")

    events = [works("A", "1", " 7 ", "05-30", None), works("AB", "2", "7", "06-01", "06-03"),
              works("ABC", "2", "x", "06-01", "06-03"), works("ABCD", "2", "7", "06-03", "06-02")]
    found = jobs.road_occupation(spark, write_tables(spark, str(tmp_path), events))
    assert _rows(found) == [(1, 2025, 5, 2, 2, 0), (1, 2025, 6, 1, 1, 1), (2, 2025, 6, 3, 3, 1)]


def test_works_touching_next_month_are_expected(spark, tmp_path):
    def plan(permit, usrn, first, last, status="planned", **kw):
        return event(permit_reference_number=permit, event_reference=1, usrn=usrn, work_status_ref=status, work_category="Minor",
                     traffic_management_type_ref="none", proposed_start_date=first, proposed_end_date=last, **kw)

    events = [
        plan("A", "7", "2025-06-20", "2025-07-01", "in_progress"), plan("B", "7", "2025-07-31", "2025-08-02"),
        plan("C", "8", "2025-07-05", "2025-07-05"), plan("D", "8", "2025-06-01", "2025-06-30"),
        plan("E", "8", "2025-08-01", "2025-08-03"), plan("F", "8", "2025-07-01", "2025-07-03", "completed"),
        plan("G", "8", "2025-07-01", "2025-07-03", month=7), plan("H", "8", "2025-07-03", "2025-07-01"),
    ]
    root = write_tables(spark, str(tmp_path), events, [{"usrn": 7, "street_type": "1"}], links_to(7, 6))
    assert _rows(jobs.upcoming_disruption(spark, root)) == [
        (7, 2, dt.date(2025, 7, 1), 2.8), (8, 1, dt.date(2025, 7, 5), 1.2)]
