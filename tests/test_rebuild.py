"""Rebuilding all reports of a month into a store that earlier runs have filled."""

from kerbwise import jobs
from kerbwise.sinks.tables import read_table

from .conftest import data_dir


def test_reports_are_replaced_and_archives_kept(spark, tmp_path):
    root, store = data_dir("sf0.001"), str(tmp_path / "store")

    def run(month):
        return {r.table_name: r.rows for r in jobs.rebuild_reports(spark, root, 2025, month, store).collect()}

    def archive():
        return {r.period: r["count"] for r in spark.read.parquet(f"{store}/archive_scores_england").groupBy("period").count().collect()}

    may = run(5)
    kept = archive()
    june = run(6)
    assert len(june) == 16
    assert june["archive_scores_england"] == may["impact_scores_england"] > 0
    assert archive() == kept | {"04_2025": may["impact_scores_england"]}
    assert run(6) == june and archive() == kept | {"04_2025": may["impact_scores_england"]}
    for name in june:
        if not name.startswith("archive"):
            month = {} if name in ("street_property_counts", "authority_profile", "annual_new_connections") else {"year": 2025, "month": 6}
            expected = getattr(jobs, name)(spark, root, **month).drop("date_processed", "date_time_processed")
            stored = read_table(spark, f"{store}/{name}").select(*expected.columns)
            assert stored.exceptAll(expected).isEmpty() and stored.count() == expected.count() == june[name], name
