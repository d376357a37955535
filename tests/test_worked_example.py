"""A month worked out by hand from the scoring rules (made-up authorities, promoters and streets)."""

import os

import pytest

from kerbwise import jobs

from .builders import event, flows, lengths, links_to, write_tables


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    barnet, peterborough, cardiff = "LONDON BOROUGH OF BARNET", "PETERBOROUGH CITY COUNCIL", "CARDIFF COUNCIL"

    def ev(ref, permit, etype, status, auth, code, usrn, promoter, cat, ttro, sens, tm, minute, **kw):
        return event(event_reference=ref, permit_reference_number=permit, event_type=etype, work_status_ref=status,
                     highway_authority=auth, highway_authority_swa_code=code, usrn=usrn, promoter_swa_code=promoter,
                     work_category=cat, is_ttro_required=ttro, is_traffic_sensitive=sens,
                     traffic_management_type_ref=tm, street_name=f"Street {usrn}",
                     event_time=f"2025-06-10T08:{minute:02d}:00.000Z", **kw)

    events = [
        ev(1, "A", "WORK_START", "in_progress", barnet, "5090", "100", "030", "Major", "Yes", "Yes", "road_closure", 1),
        ev(2, "A", "WORK_STOP", "completed", barnet, "5090", "100", "030", "Major", "Yes", "Yes", "road_closure", 2),
        ev(3, "B", "WORK_START", "in_progress", barnet, "5090", "100", "9100", "Standard", "No", "No", None, 3),
        ev(4, "B", "PERMIT_UPDATE", "in_progress", barnet, "5090", "100", "9100", "Minor", "No", "No", None, 4),
        ev(5, "C", "WORK_STOP", "completed", peterborough, "540", "200", "9100", "Immediate - urgent", "No", "Yes", "give_and_take", 5),
        ev(6, "D", "WORK_START", "in_progress", cardiff, "6815", "300", "77", "HS2 (Highway)", "No", "No", "no_carriageway_incursion", 6),
        ev(7, "E", "PERMIT_UPDATE", "planned", peterborough, "540", "200", "030", "Major", "No", "No", "lane_closure", 7),
    ]
    streets = [{"usrn": u, "geometry": f"MULTILINESTRING (({u} 0, {u} 1))", "street_type": "Designated Street Name"}
               for u in (100, 200, 300)]
    links = links_to(100, 6) + links_to(200, 501, 100) + links_to(999, 3, 1000)
    organisations = [
        {"swa_code": "5090", "account_name": barnet, "account_type": "London Borough"},
        {"swa_code": "540", "account_name": peterborough, "account_type": "English Unitary"},
        {"swa_code": "6815", "account_name": cardiff, "account_type": "Welsh Unitary"},
        {"swa_code": "30", "account_name": "ACME TELECOM", "account_type": "Statutory Undertaker",
         "ofcom_licence": "Yes", "ofgem_electricity_licence": "Yes"},
        {"swa_code": "9100.0", "account_name": "ACME WATER", "account_type": "Statutory Undertaker",
         "ofwat_licence": "Water and sewerage"},
    ]
    authorities = [
        {"id": 1, "name": "Barnet", "region_id": 1, "ons_code": "E09000003"},
        {"id": 2, "name": "Peterborough", "region_id": 2, "ons_code": "E06000031"},
        {"id": 3, "name": "Cardiff", "region_id": 3, "ons_code": "W06000015"},
    ]
    road = [lengths("E09000003", "800"), lengths("E06000031", "250"), lengths("W06000015", "100")]
    traffic = [flows("E09000003", 1600.0), flows("E06000031", 1000.0), flows("W06000015", 1000.0)]
    return write_tables(spark, os.path.join(folder, "tables"), events, streets, links, organisations,
                        authorities, road, traffic)


def test_work_lists(spark, example):
    done = {r.permit_reference_number for r in jobs.completed_works_england(spark, example).collect()}
    open_ = {r.permit_reference_number: r for r in jobs.in_progress_works_england(spark, example).collect()}
    assert done == {"A", "C"}
    assert set(open_) == {"B", "D"}
    assert open_["B"].work_category == "Minor"  # the later of B's two events
    assert open_["B"].ofwat_licence == "Water and sewerage"
    assert open_["B"].uprn_count == 6


def test_scores(spark, example):
    rows = {r.usrn: r for r in jobs.impact_scores_england(spark, example).collect()}
    assert set(rows) == {"100", "200", "300"}
    assert rows["100"].total_impact_level == pytest.approx(10.3)
    assert rows["100"].traffic_density == pytest.approx(2.0)
    assert rows["100"].network_importance_factor == pytest.approx(0.5)
    assert rows["100"].weighted_impact_level == pytest.approx(15.45)
    assert rows["200"].total_impact_level == pytest.approx(7.1)
    assert rows["200"].network_importance_factor == pytest.approx(1.0)
    assert rows["200"].weighted_impact_level == pytest.approx(14.2)
    assert rows["300"].total_impact_level == pytest.approx(2.2)
    assert rows["300"].weighted_impact_level is None


def test_london_uses_national_maximum(spark, example):
    rows = jobs.impact_scores_london(spark, example).collect()
    assert [r.usrn for r in rows] == ["100"]
    assert rows[0].weighted_impact_level == pytest.approx(15.45)


def test_sectors(spark, example):
    rows = jobs.collaboration_overview(spark, example).collect()
    got = {(r.highway_authority, r.sector): r.total_works_count for r in rows}
    assert got == {
        ("CARDIFF COUNCIL", "Other"): 1,
        ("LONDON BOROUGH OF BARNET", "Telecoms"): 1,
        ("LONDON BOROUGH OF BARNET", "Water"): 1,
        ("PETERBOROUGH CITY COUNCIL", "Water"): 1,
    }


def test_property_counts_ignore_orphans(spark, example):
    got = {r.usrn: r.uprn_count for r in jobs.street_property_counts(spark, example).collect()}
    assert got == {100: 6, 200: 501}
    orphans = {r.identifier_2: r.links for r in jobs.orphan_property_links(spark, example).collect()}
    assert orphans == {999: 3}


def test_quality_passes(spark, example):
    rows = jobs.quality_report(spark, example).collect()
    assert len(rows) == 18
    assert all(r.passed for r in rows)
