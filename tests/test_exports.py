"""Every exporting job, run twice into one folder: files, columns and rows of the second run."""

from __future__ import annotations

import glob
import os

import pytest

from ridgeline.plans import property

FEEDS = ("sale", "refi")
# Job, its export folders below the output folder, and whether each is a single file.
EXPORTS = [
    (property.enrich_feeds_with_parcels, FEEDS, False),
    (property.enrich_feed_addresses_with_parcels, FEEDS, False),
    (property.link_recorder_addresses, FEEDS, False),
    (property.clean_address_list, FEEDS, True),
    (property.unmatched_feed_records, FEEDS, True),
    (property.reconcile_feeds_to_parcels, [f"{part}/{feed}" for part in ("matched", "unmatched", "full") for feed in FEEDS], True),
    (property.export_parcel_indicator_codes, [""], True),
    (property.export_parcels_by_indicator, [""], False),
]


def _read(spark, folder):
    return spark.read.option("header", True).option("multiLine", True).option("escape", "\\").csv(folder)


@pytest.mark.parametrize("job,folders,single", EXPORTS, ids=lambda v: getattr(v, "__name__", None))
def test_second_run_replaces_the_first(spark, small_data, scratch, job, folders, single):
    job(spark, small_data, out_dir=scratch)
    before = set(glob.glob(f"{scratch}/**/*.csv", recursive=True))
    result = job(spark, small_data, out_dir=scratch)
    after = set(glob.glob(f"{scratch}/**/*.csv", recursive=True))
    assert after and not before & after
    for folder in folders:
        path = os.path.join(scratch, folder)
        if single:
            assert len(glob.glob(f"{path}/*.csv")) == 1
        if folder in FEEDS:
            assert _read(spark, path).count() == result.where(result.feed == folder).count()
    if job is property.export_parcels_by_indicator:
        counts = {r[0]: r[1] for r in _read(spark, scratch).groupBy("property_indicator_code").count().collect()}
        assert counts == {r[0]: r[1] for r in result.collect()}
    if job is property.export_parcel_indicator_codes:
        assert {int(r[0]) for r in _read(spark, scratch).collect()} == {r[0] for r in result.collect()}


def test_full_export_pairs_the_right_rows_when_files_are_split_anew(spark, small_data, scratch):
    """Row ids must not depend on how many tasks read the tables."""
    key = "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set(key, "3")
    try:
        result = property.reconcile_feeds_to_parcels(spark, small_data, out_dir=scratch)
        spark.conf.set(key, "17")
        again = property.reconcile_feeds_to_parcels(spark, small_data, out_dir=scratch + "-again")
    finally:
        spark.conf.unset(key)
    for feed in FEEDS:
        expected = sorted((r.document_number, r.apn) for r in result.where(result.feed == feed).collect())
        for folder in (scratch, scratch + "-again"):
            full = _read(spark, f"{folder}/full/{feed}")
            assert sorted((r[0], r[1]) for r in full.select(f"document_number_{feed}", "apn_parcel").collect()) == expected
        ids = [_read(spark, f"{f}/full/{feed}").select(f"row_id_{feed}", "row_id_parcel").collect() for f in (scratch, scratch + "-again")]
        assert sorted(ids[0]) == sorted(ids[1])
    assert again.count() == result.count()


def _address(number, street, zip_code, city="AUSTIN", document="d1"):
    return (document, number, None, street, "STREET", None, None, city, "TX", zip_code)


@pytest.fixture()
def address_tables(spark, scratch):
    """Made-up feed and recorder rows: an empty key, a ZIP without its leading zero, repeated rows."""
    columns = "document_number string, street_number string, direction_one string, street string, street_type string, " \
              "direction_two string, suite string, city string, state string, zip string"
    rows = [_address("12", "OAK", "2139", document="d2"), _address("12", "OAK", "02139", "WACO", "d1"), _address("12", "OAK", "02139", "WACO", "d1"),
            (None,) * 10, _address("9", "ELM", None)]
    for table in ("home_sales", "refinances"):
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{scratch}/{table}.parquet")
    recorder = [("1-1-1", "12 OAK ST", "OAK", "AUSTIN", "TX", "2139"), ("1-1-1", "12 OAK ST", "OAK", "AUSTIN", "TX", "2139"),
                ("2-2-2", "12 OAK ST", "OAK", "AUSTIN", "TX", "02139"), ("3-3-3", "9 PINE ST", "PINE", "AUSTIN", "TX", "02139")]
    spark.createDataFrame(recorder, "apn_formatted string, property_address_full string, property_address_street_name string, "
                          "property_address_city string, property_address_state string, property_address_zip string"
                          ).coalesce(1).write.parquet(f"{scratch}/recorder_records.parquet")
    return scratch


def test_mailing_list_keeps_the_first_row_of_each_address(spark, address_tables):
    rows = property.clean_address_list(spark, address_tables, export=False).where("feed = 'sale'").collect()
    assert [(r.street_line.split()[0], r.zip, r.city_line) for r in rows] == [("12", "02139", "WACO TX 02139")]


def test_recorder_match_uses_padded_zips_and_one_document_per_address(spark, address_tables):
    rows = property.link_recorder_addresses(spark, address_tables, export=False).where("feed = 'refi'").collect()
    matched = [(r.apn, r.recorder_address) for r in rows if r.recorder_address.startswith("12")]
    assert matched == [("1-1-1", "12 OAK ST AUSTIN TX 02139")]
