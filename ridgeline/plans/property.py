"""Property-record jobs: address standardization, feed-to-parcel linkage and exports.

Both transaction feeds (home sales and refinances) are processed with the same
plan and unioned with a ``feed`` tag ('sale', 'refi'). Jobs that export write
below ``out_dir``; when it is not given, into a fixed folder per job in the session's
warehouse. Each run replaces the job's earlier output.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.address import (
    alnum_only,
    join_parts,
    pad_zip,
    standardize_address,
    standardize_state,
    standardize_units,
    street_type_lookup,
)
from ridgeline.operators.joins import shuffled
from ridgeline.operators.linkage import (
    FEED_ADDRESS_COLUMNS,
    FEED_STREET_PARTS,
    FIVE_RULES,
    THREE_RULES,
    feed_keys,
    keep_linkable,
    match_pairs,
    near_pairs,
    parcel_keys,
    repeated_keys,
)
from ridgeline.operators.match_weights import FEED_PARTS, PARCEL_PARTS, RESULTS, compared_pairs, learn_weights
from ridgeline.operators.price_index import index_levels, repeat_sales
from ridgeline.operators.rows import add_file_row_id, keep_first
from ridgeline.session import checkpoint_root, export_folder, read_table
from ridgeline.sources.files import write_by_category, write_csv, write_single_csv

log = logging.getLogger(__name__)

FEEDS = (("sale", "home_sales"), ("refi", "refinances"))
# Property indicator codes known to the code dictionary.
INDICATOR_CODES = (10, 20, 30, 40, 90)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    folder = out_dir or export_folder(spark, name)
    log.info("%s exports to %s", name, folder)
    return folder


def _feeds(spark: SparkSession, data: str) -> list[tuple[str, DataFrame]]:
    return [(feed, read_table(spark, data, table)) for feed, table in FEEDS]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- column standardizers ---------------------------------------------------------

def clean_parcel_numbers(spark: SparkSession, data: str) -> DataFrame:
    """Parcel numbers with formatting stripped, so punctuation variants compare equal."""
    parcels = read_table(spark, data, "parcels")
    return parcels.select("apn", alnum_only("apn").alias("apn_clean"))


def standardize_parcel_addresses(spark: SparkSession, data: str) -> DataFrame:
    """Each parcel's one-line address with street suffixes standardized."""
    parcels = read_table(spark, data, "parcels")
    return parcels.select("apn", "situs_street_address",
                          standardize_address("situs_street_address").alias("address_std"))


def standardize_unit_designators(spark: SparkSession, data: str) -> DataFrame:
    """Feed suites with unit designators abbreviated (SUITE 4 -> STE 4)."""
    return _union([df.select(F.lit(feed).alias("feed"), "document_number", "suite",
                             standardize_units("suite").alias("suite_std")) for feed, df in _feeds(spark, data)])


def standardize_state_names(spark: SparkSession, data: str) -> DataFrame:
    """Feed states with full state names replaced by postal codes."""
    return _union([df.select(F.lit(feed).alias("feed"), "document_number", "state",
                             standardize_state("state").alias("state_std")) for feed, df in _feeds(spark, data)])


# --- keys -------------------------------------------------------------------------

def feed_address_keys(spark: SparkSession, data: str) -> DataFrame:
    """Matching keys (full, alt, no_suite, zip) of every feed row."""
    suffixes = street_type_lookup(read_table(spark, data, "street_suffixes"))
    parts = []
    for feed, df in _feeds(spark, data):
        keyed = feed_keys(df, suffixes)
        parts.append(keyed.select(F.lit(feed).alias("feed"), "document_number", F.col("k_full").alias("full"),
                                  F.col("k_alt").alias("alt"), F.col("k_no_suite").alias("no_suite"),
                                  F.col("k_zip").alias("zip")))
    return _union(parts)


def parcel_address_keys(spark: SparkSession, data: str) -> DataFrame:
    """Matching keys (full, no_suite, raw, zip) of every parcel."""
    keyed = parcel_keys(read_table(spark, data, "parcels"),
                        street_type_lookup(read_table(spark, data, "street_suffixes")))
    return keyed.select("apn", F.col("k_full").alias("full"), F.col("k_no_suite").alias("no_suite"),
                        F.col("k_raw").alias("raw"), F.col("k_zip").alias("zip"))


# --- five-rule enrichment ---------------------------------------------------------

def _kept_parcels(parcels: DataFrame, suffixes: DataFrame) -> DataFrame:
    return keep_linkable(parcel_keys(parcels, suffixes), parcels.columns)


def _enrich_feed(feed_df: DataFrame, parcels: DataFrame, suffixes: DataFrame,
                 parcel_payload: Sequence[str]) -> DataFrame:
    """Kept feed rows left-joined to every parcel they match under the five rules."""
    kept = keep_linkable(feed_keys(feed_df, suffixes), feed_df.columns)
    pairs = match_pairs(kept, parcels, FIVE_RULES, parcel_payload=parcel_payload)
    matched = pairs.drop("k_alt", "k_no_suite")
    return kept.join(shuffled(matched), ["k_full", "k_zip"], "left")


def enrich_rows(spark: SparkSession, data: str, address_only: bool = False,
                parcel_payload: Sequence[str] = ("apn",)) -> list[tuple[str, DataFrame, list[str]]]:
    """Per feed: (feed, enriched rows, the feed's input columns)."""
    suffixes = street_type_lookup(read_table(spark, data, "street_suffixes"))
    parcels = _kept_parcels(read_table(spark, data, "parcels"), suffixes)
    out = []
    for feed, df in _feeds(spark, data):
        if address_only:
            df = df.select(*FEED_ADDRESS_COLUMNS)
        out.append((feed, _enrich_feed(df, parcels, suffixes, parcel_payload), list(df.columns)))
    return out


def _linked_once(spark: SparkSession, parts) -> list[tuple[str, DataFrame, list[str]]]:
    """The same parts, with the rows written to the shared folder: exports and results then read them from there."""
    checkpoint_root(spark)
    return [(feed, rows.checkpoint(), feed_columns) for feed, rows, feed_columns in parts]


def _enrich_result(parts, with_document: bool) -> DataFrame:
    cols = [F.col("k_full").alias("full"), F.col("k_alt").alias("alt"), F.col("k_no_suite").alias("no_suite"),
            F.col("k_zip").alias("zip"), F.col("p_apn").alias("apn"), F.col("p_full").alias("parcel_full"),
            F.col("p_raw").alias("parcel_raw")]
    selected = []
    for feed, rows, _ in parts:
        lead = [F.lit(feed).alias("feed")] + ([F.col("document_number")] if with_document else [])
        selected.append(rows.select(*lead, *cols))
    return _union(selected)


def _export_enriched(spark: SparkSession, parts, parcel_columns: Sequence[str], out_dir: str) -> None:
    for feed, rows, feed_cols in parts:
        export = rows.select(
            *[F.col(c).alias(f"{c}_{feed}") for c in feed_cols],
            *[F.col(f"p_{c}").alias(f"{c}_parcel") for c in parcel_columns],
            F.col("p_situs_street_address").alias("parcel_address_raw"),
        )
        string_cols = [f.name for f in export.schema.fields if f.dataType.simpleString() == "string"]
        write_csv(export.fillna("", subset=string_cols), os.path.join(out_dir, feed))


def enrich_feeds_with_parcels(spark: SparkSession, data: str, out_dir: str | None = None,
                              export: bool = True) -> DataFrame:
    """Five-rule left linkage of each feed to the parcel roll; exports every column of both sides."""
    parcel_columns = read_table(spark, data, "parcels").columns
    parts = enrich_rows(spark, data, parcel_payload=parcel_columns if export else ("apn",))
    if export:
        parts = _linked_once(spark, parts)
        _export_enriched(spark, parts, parcel_columns, _out(spark, out_dir, "enrich_feeds_with_parcels"))
    return _enrich_result(parts, with_document=True)


def enrich_feed_addresses_with_parcels(spark: SparkSession, data: str, out_dir: str | None = None,
                                       export: bool = True) -> DataFrame:
    """The five-rule linkage on the feeds' nine address columns only."""
    parcel_columns = read_table(spark, data, "parcels").columns
    parts = enrich_rows(spark, data, address_only=True,
                        parcel_payload=parcel_columns if export else ("apn",))
    if export:
        parts = _linked_once(spark, parts)
        _export_enriched(spark, parts, parcel_columns, _out(spark, out_dir, "enrich_feed_addresses_with_parcels"))
    return _enrich_result(parts, with_document=False)


def linkage_rule_breakdown(spark: SparkSession, data: str) -> DataFrame:
    """Enriched rows per feed credited to the first rule that links them ('none' if unmatched)."""
    parts = []
    for feed, rows, _ in enrich_rows(spark, data):
        parts.append(rows.select(F.lit(feed).alias("feed"), F.coalesce("rule", F.lit("none")).alias("rule")))
    return _union(parts).groupBy("feed", "rule").agg(F.count(F.lit(1)).alias("n"))


def match_rate_by_zip(spark: SparkSession, data: str) -> DataFrame:
    """Per feed and ZIP: kept feed rows, those with a parcel, and the share."""
    parts = []
    for feed, rows, _ in enrich_rows(spark, data):
        per_row = rows.groupBy("k_full", "k_zip").agg(F.max(F.col("p_full").isNotNull().cast("int")).alias("_m"))
        parts.append(per_row.select(F.lit(feed).alias("feed"), F.col("k_zip").alias("zip"), "_m"))
    per_zip = _union(parts).groupBy("feed", "zip").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("_m").cast("long").alias("n_matched"))
    return per_zip.withColumn("match_rate", (F.col("n_matched") / F.col("n_records")).cast("double"))


def near_miss_parcels(spark: SparkSession, data: str) -> DataFrame:
    """Feed records without a parcel, with the parcels whose address differs by at most three characters.

    Shows which addresses the exact rules lose, for review and to improve the address cleaning.
    """
    checkpoint_root(spark)
    suffixes = street_type_lookup(read_table(spark, data, "street_suffixes"))
    parcels = _kept_parcels(read_table(spark, data, "parcels"), suffixes).select("k_full", "k_raw", "k_zip", "apn").checkpoint()
    found = []
    for feed, df in _feeds(spark, data):
        kept = keep_linkable(feed_keys(df, suffixes), df.columns)
        kept = kept.select("k_full", "k_alt", "k_no_suite", "k_zip", "document_number").checkpoint()
        alone = _unmatched(kept, match_pairs(kept, parcels, FIVE_RULES))
        found.append(near_pairs(alone, parcels, feed_payload=["document_number"], parcel_payload=["apn"]).select(
            F.lit(feed).alias("feed"), F.col("f_document_number").alias("document_number"), F.col("f_full").alias("full"),
            F.col("f_zip").alias("zip"), F.col("p_apn").alias("apn"), F.col("p_full").alias("parcel_full"),
            F.col("p_zip").alias("parcel_zip"), "distance"))
    return _union(found)


def probable_address_links(spark: SparkSession, data: str) -> DataFrame:
    """Feed records and parcels at one house number of a ZIP, with the probability that their addresses are the same.

    What a match looks like is learned from the pairs themselves, and logged. Helps to choose
    which near misses to accept, where the exact rules find no parcel.
    """
    checkpoint_root(spark)
    suffixes = street_type_lookup(read_table(spark, data, "street_suffixes"))
    parcels = _kept_parcels(read_table(spark, data, "parcels"), suffixes).select("k_full", "k_zip", "apn", *PARCEL_PARTS).checkpoint()
    found = []
    for feed, df in _feeds(spark, data):
        kept = keep_linkable(feed_keys(df, suffixes), df.columns).select("k_full", "k_zip", "document_number", *FEED_PARTS)
        found.append(compared_pairs(kept, parcels, suffixes).select(F.lit(feed).alias("feed"), "*"))
    pairs = _union(found).checkpoint()
    counts = {tuple(r)[:-1]: r["count"] for r in pairs.groupBy(*RESULTS).count().collect()}  # at most 24 patterns
    if not counts:
        return pairs.withColumn("probability", F.lit(None).cast("double"))
    weights = learn_weights(counts)
    log.info("%.4f of the pairs match; results of matches %s, of other pairs %s", weights.match_share, weights.matches, weights.others)
    schema = "street_match string, direction_agrees boolean, type_agrees boolean, unit_agrees boolean, probability double"
    learned = spark.createDataFrame([(*pattern, p) for pattern, p in weights.probability.items()], schema)
    return pairs.join(F.broadcast(learned), list(RESULTS)).select(*pairs.columns, "probability")


# --- parcel histories ---------------------------------------------------------------

# Date and amount of an event, per feed.
EVENT_COLUMNS = {"sale": ("sale_date", "sale_price"), "refi": ("loan_date", "loan_amount")}


def parcel_events(spark: SparkSession, data: str, feeds: Sequence[str] = ("sale", "refi")) -> DataFrame:
    """(zip, parcel_full, apn, feed, document_number, event_date, amount) of every dated document of ``feeds`` and parcel it matches.

    Of a document that was delivered several times, the greatest row counts. A document that
    matches several parcels is an event of each.
    """
    checkpoint_root(spark)
    suffixes = street_type_lookup(read_table(spark, data, "street_suffixes"))
    parcels = _kept_parcels(read_table(spark, data, "parcels"), suffixes).select("k_full", "k_raw", "k_zip", "apn").checkpoint()
    events = []
    for feed, df in _feeds(spark, data):
        if feed not in feeds:
            continue
        date, amount = EVENT_COLUMNS[feed]
        documents = feed_keys(keep_first(df, ["document_number"], last=True), suffixes)
        dated = documents.where((F.col("k_full") != "") & (F.col("k_zip") != "") & F.col(date).isNotNull()).select(
            "k_full", "k_alt", "k_no_suite", "k_zip", "document_number", F.col(date).alias("event_date"), F.col(amount).alias("amount")).checkpoint()
        pairs = match_pairs(dated, parcels, FIVE_RULES, feed_payload=["document_number", "event_date", "amount"], parcel_payload=["apn"])
        events.append(pairs.select(F.col("k_zip").alias("zip"), F.col("p_full").alias("parcel_full"), F.col("p_apn").alias("apn"),
                                   F.lit(feed).alias("feed"), "document_number", "event_date", "amount"))
    return _union(events)


def number_events(events: DataFrame) -> DataFrame:
    """Add event_no, which counts a parcel's events by date, and last_sale_price, the amount of its latest sale before the event.

    On one date sales come before refinances, then documents go by number. Sales without an amount don't count as a price.
    """
    in_order = Window.partitionBy("zip", "parcel_full").orderBy("event_date", F.desc("feed"), "document_number")
    price = F.when((F.col("feed") == "sale") & (F.col("amount") > 0), F.col("amount"))
    return events.withColumns({
        "event_no": F.row_number().over(in_order),
        "last_sale_price": F.last(price, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))})


def property_history(spark: SparkSession, data: str) -> DataFrame:
    """Each parcel's sales and refinances in order, with the price it last sold for before each."""
    return number_events(parcel_events(spark, data)).select(
        "zip", "parcel_full", "event_no", "apn", "feed", "document_number", "event_date", "amount", "last_sale_price")


def repeat_sales_price_index(spark: SparkSession, data: str) -> DataFrame:
    """House prices per month, from parcels that sold more than once; the first month is 100.

    Comparing each parcel with itself leaves out which kinds of houses happened to sell in a month.
    Only sums per pair of months reach the driver, whose number the calendar bounds.
    """
    sales = parcel_events(spark, data, feeds=["sale"]).where("amount > 0")
    levels = index_levels([tuple(r) for r in repeat_sales(sales).collect()])
    return spark.createDataFrame(levels, "month date, n_pairs long, price_index double")


# --- three-rule reconciliation ------------------------------------------------------

def _reconcile_parts(spark: SparkSession, data: str, with_ids: bool = False):
    """Per feed: its rows, the parcels' rows, the kept feed rows and their matches.

    ``with_ids`` numbers the rows of both sides, for joins back to all their columns.
    """
    number = add_file_row_id if with_ids else lambda table: table
    ids = ("row_id",) if with_ids else ()
    suffixes = street_type_lookup(read_table(spark, data, "street_suffixes"))
    parcels_in = number(read_table(spark, data, "parcels"))
    parcel_cols = [c for c in parcels_in.columns if c != "row_id"]
    parcels = keep_linkable(parcel_keys(parcels_in, suffixes), parcel_cols)
    out = []
    for feed, df in _feeds(spark, data):
        feed_in = number(df)
        feed_cols = [c for c in feed_in.columns if c != "row_id"]
        kept = keep_linkable(feed_keys(feed_in, suffixes, strip_zeros=False), feed_cols)
        kept = kept.where(F.col("k_no_suite") != "")
        pairs = match_pairs(kept, parcels, THREE_RULES, feed_payload=(*ids, "document_number"),
                            parcel_payload=(*ids, "apn"))
        out.append((feed, feed_in, parcels_in, kept, pairs))
    return out


def _pairs_result(feed: str, pairs: DataFrame) -> DataFrame:
    return pairs.select(F.lit(feed).alias("feed"), "document_number", F.col("k_full").alias("full"),
                        F.col("k_no_suite").alias("no_suite"), F.col("k_zip").alias("zip"),
                        F.col("p_apn").alias("apn"), F.col("p_full").alias("parcel_full"),
                        F.col("p_raw").alias("parcel_raw"))


def _unmatched(kept: DataFrame, pairs: DataFrame) -> DataFrame:
    return kept.join(shuffled(pairs.select("k_full", "k_zip")), ["k_full", "k_zip"], "left_anti")


def reconcile_feeds_to_parcels(spark: SparkSession, data: str, out_dir: str | None = None,
                               export: bool = True) -> DataFrame:
    """Three-rule linkage of each feed to the parcel roll.

    Input rows get stable consecutive ids; matched pairs, unmatched feed rows
    and the full original columns of both sides of each pair are exported as
    one CSV file per feed, and the matched and unmatched counts are logged.
    """
    checkpoint_root(spark)
    out = _out(spark, out_dir, "reconcile_feeds_to_parcels") if export else None
    results = []
    for feed, feed_in, parcels_in, kept, pairs in _reconcile_parts(spark, data, with_ids=export):
        pairs = pairs.checkpoint()
        if export:
            write_single_csv(_pairs_result(feed, pairs), os.path.join(out, "matched", feed))
            n_unmatched = Observation()
            unmatched = _unmatched(kept, pairs).select(*feed_in.columns).observe(n_unmatched, F.count(F.lit(1)).alias("n"))
            write_single_csv(unmatched, os.path.join(out, "unmatched", feed))
            ids = pairs.select(F.col("row_id").alias("_fid"), F.col("p_row_id").alias("_pid"))
            full = (ids.join(shuffled(feed_in.select(*[F.col(c).alias(f"{c}_{feed}") for c in feed_in.columns])),
                             F.col("_fid") == F.col(f"row_id_{feed}"))
                    .join(shuffled(parcels_in.select(*[F.col(c).alias(f"{c}_parcel") for c in parcels_in.columns])),
                          F.col("_pid") == F.col("row_id_parcel"))
                    .drop("_fid", "_pid"))
            write_single_csv(full, os.path.join(out, "full", feed))
            log.info("feed %s: %d matched pairs, %d unmatched records", feed, pairs.count(), n_unmatched.get["n"])
        results.append(_pairs_result(feed, pairs))
    return _union(results)


def unmatched_feed_records(spark: SparkSession, data: str, out_dir: str | None = None,
                           export: bool = True) -> DataFrame:
    """Kept feed rows of the reconciliation that match no parcel."""
    out = _out(spark, out_dir, "unmatched_feed_records") if export else None
    results = []
    for feed, feed_in, _, kept, pairs in _reconcile_parts(spark, data):
        rows = _unmatched(kept, pairs)
        if export:
            write_single_csv(rows.select(*[c for c in feed_in.columns if c != "row_id"]), os.path.join(out, feed))
        results.append(rows.select(F.lit(feed).alias("feed"), "document_number", F.col("k_full").alias("full"),
                                   F.col("k_no_suite").alias("no_suite"), F.col("k_zip").alias("zip")))
    return _union(results)


DROPPED = ("no_key", "duplicate", "no_street")


def feed_record_outcomes(spark: SparkSession, data: str, out_dir: str | None = None, export: bool = True) -> DataFrame:
    """What the reconciliation does with each delivered row: match it, leave it unmatched, or drop it and why.

    no_key: no address or ZIP; duplicate: another row of the same address is kept; no_street: nothing left
    without the suite. Dropped rows are exported with all their columns and the outcome.
    """
    checkpoint_root(spark)
    out = _out(spark, out_dir, "feed_record_outcomes") if export else None
    suffixes = street_type_lookup(read_table(spark, data, "street_suffixes"))
    parcels = _kept_parcels(read_table(spark, data, "parcels"), suffixes).select("k_full", "k_raw", "k_zip").checkpoint()
    results = []
    for feed, df in _feeds(spark, data):
        keyed = feed_keys(add_file_row_id(df), suffixes, strip_zeros=False)
        kept = keep_linkable(keyed, df.columns).select("row_id", "k_full", "k_no_suite", "k_zip").checkpoint()
        has_street = F.col("k_no_suite") != ""
        matched = match_pairs(kept.where(has_street), parcels, THREE_RULES, feed_payload=["row_id"]).select("row_id", F.lit("matched").alias("matched")).distinct()
        fate = F.when(~has_street, "no_street").otherwise(F.coalesce("matched", F.lit("unmatched")))
        fates = kept.join(matched, "row_id", "left").select("row_id", fate.alias("fate"))
        outcome = F.when((F.col("k_full") == "") | (F.col("k_zip") == ""), "no_key").otherwise(F.coalesce("fate", F.lit("duplicate")))
        rows = keyed.join(fates, "row_id", "left").select(*df.columns, outcome.alias("outcome")).checkpoint()
        if export:
            write_csv(rows.where(F.col("outcome").isin(*DROPPED)), os.path.join(out, feed))
        results.append(rows.select(F.lit(feed).alias("feed"), "document_number", "outcome"))
    return _union(results)


def feed_match_counts(spark: SparkSession, data: str) -> DataFrame:
    """Matched pairs and unmatched rows per feed (four rows)."""
    parts = []
    for feed, _, _, kept, pairs in _reconcile_parts(spark, data):
        parts.append(pairs.select(F.lit(feed).alias("feed"), F.lit("matched").alias("outcome")))
        parts.append(_unmatched(kept, pairs).select(F.lit(feed).alias("feed"), F.lit("unmatched").alias("outcome")))
    counts = _union(parts).groupBy("feed", "outcome").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(f, o) for f, _ in FEEDS for o in ("matched", "unmatched")],
                                 "feed string, outcome string")
    return grid.join(counts, ["feed", "outcome"], "left").select(
        "feed", "outcome", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


# --- recorder linkage and mailing list ------------------------------------------------

def link_recorder_addresses(spark: SparkSession, data: str, out_dir: str | None = None,
                            export: bool = True) -> DataFrame:
    """Feeds matched to recorder documents on standardized address and ZIP; distinct display rows."""
    recorder = read_table(spark, data, "recorder_records")
    rec_cols = recorder.columns
    rec = recorder.withColumns({
        "_rkey": F.coalesce(F.col("property_address_full"), F.lit("")),
        "_rzip": pad_zip("property_address_zip"),
    })
    rec_kept = keep_first(rec, ["_rkey", "_rzip"], order=rec_cols)
    rec_side = rec_kept.select(
        "_rkey", "_rzip", F.col("apn_formatted").alias("apn"),
        join_parts(["property_address_full", "property_address_city", "property_address_state", "_rzip"])
        .alias("recorder_address"))
    out = _out(spark, out_dir, "link_recorder_addresses") if export else None
    results = []
    for feed, df in _feeds(spark, data):
        cols = df.columns
        keyed = df.withColumns({"_key": standardize_address(join_parts(FEED_STREET_PARTS)),
                                "_zip": pad_zip("zip")})
        kept = keep_first(keyed, ["_key", "_zip"], order=cols)
        display = [F.col(c) for c in FEED_ADDRESS_COLUMNS[:-1]] + [F.col("_zip")]
        feed_side = kept.select("_key", "_zip", join_parts(display).alias("feed_address"))
        joined = feed_side.join(shuffled(rec_side), (F.col("_zip") == F.col("_rzip")) & (F.col("_key") == F.col("_rkey")))
        rows = joined.select(F.lit(feed).alias("feed"), "apn", "recorder_address", "feed_address").distinct()
        if export:
            write_csv(rows.drop("feed"), os.path.join(out, feed))
        results.append(rows)
    return _union(results)


def clean_address_list(spark: SparkSession, data: str, out_dir: str | None = None,
                       export: bool = True) -> DataFrame:
    """Deduplicated standardized mailing list (street line, ZIP, city line) per feed."""
    out = _out(spark, out_dir, "clean_address_list") if export else None
    results = []
    for feed, df in _feeds(spark, data):
        cols = df.columns
        keyed = df.withColumns({
            "street_line": standardize_address(join_parts(FEED_STREET_PARTS)),
            "_zip": pad_zip("zip"),
            "city_line": join_parts(["city", "state", "zip"]),
        }).where((F.col("street_line") != "") & (F.col("_zip") != ""))
        kept = keep_first(keyed, ["street_line", "_zip"], order=cols)
        rows = kept.select(F.lit(feed).alias("feed"), "street_line", F.col("_zip").alias("zip"), "city_line")
        if export:
            write_single_csv(rows.drop("feed"), os.path.join(out, feed))
        results.append(rows)
    return _union(results)


# --- roll quality and exports -------------------------------------------------------------

def duplicate_feed_deliveries(spark: SparkSession, data: str) -> DataFrame:
    """Documents delivered more than once per feed, with the number of distinct versions."""
    return _union([repeated_keys(df, "document_number").select(F.lit(feed).alias("feed"), "*")
                   for feed, df in _feeds(spark, data)])


def parcel_apn_conflicts(spark: SparkSession, data: str) -> DataFrame:
    """APNs listed on several differing roll rows."""
    conflicts = repeated_keys(read_table(spark, data, "parcels"), "apn")
    return conflicts.where(F.col("n_versions") >= 2)


def parcel_documents_by_type(spark: SparkSession, data: str) -> DataFrame:
    """Recorder documents tied to roll parcels by cleaned APN, counted per parcel and type."""
    parcels = read_table(spark, data, "parcels").select(alnum_only("apn").alias("apn_clean")).distinct()
    recorder = read_table(spark, data, "recorder_records").withColumn("apn_clean", alnum_only("apn_formatted"))
    tied = recorder.join(parcels, "apn_clean", "left_semi")
    return tied.groupBy("apn_clean", "document_type").agg(
        F.count(F.lit(1)).alias("n"), F.min("recorded_on").alias("first_recorded"),
        F.max("recorded_on").alias("last_recorded"))


def export_parcels_by_indicator(spark: SparkSession, data: str, out_dir: str | None = None,
                                codes: Sequence[int] = INDICATOR_CODES, export: bool = True) -> DataFrame:
    """Parcels with a dictionary code, exported as one CSV folder per code; rows per code."""
    parcels = read_table(spark, data, "parcels")
    kept = parcels.where(F.col("property_indicator_code").isNotNull()
                         & F.col("property_indicator_code").isin(list(codes)))
    if export:
        write_by_category(kept, "property_indicator_code", _out(spark, out_dir, "export_parcels_by_indicator"))
    return kept.groupBy("property_indicator_code").agg(F.count(F.lit(1)).alias("n"))


def export_parcel_indicator_codes(spark: SparkSession, data: str, out_dir: str | None = None,
                                  export: bool = True) -> DataFrame:
    """Distinct non-null indicator codes on the roll, exported as one CSV file."""
    codes = (read_table(spark, data, "parcels").select("property_indicator_code")
             .where(F.col("property_indicator_code").isNotNull()).distinct())
    if export:
        write_single_csv(codes, _out(spark, out_dir, "export_parcel_indicator_codes"))
    return codes


# --- recorder keys and price trends ----------------------------------------------------------

def standardize_recorder_addresses(spark: SparkSession, data: str) -> DataFrame:
    """Recorder street names and addresses with the suffix rules applied, as matching keys."""
    def std(column: str) -> Column:
        return standardize_address(F.coalesce(F.col(column), F.lit("")))

    return read_table(spark, data, "recorder_records").select(
        "apn_formatted", std("property_address_street_name").alias("street_name_std"),
        std("property_address_full").alias("address_std"), pad_zip("property_address_zip").alias("zip"))


def zip_price_trends(spark: SparkSession, data: str) -> DataFrame:
    """Median sale price per ZIP and month, and its ratio to the same month a year earlier."""
    sales = keep_first(read_table(spark, data, "home_sales"), ["document_number"], last=True).where(
        F.col("sale_date").isNotNull() & (F.col("sale_price") > 0) & (F.trim("zip") != ""))
    monthly = sales.groupBy(F.substring(pad_zip("zip"), 1, 5).alias("zip5"),
                            F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.median(F.col("sale_price").cast("double")).alias("median_price"))
    year_before = Window.partitionBy("zip5").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    return monthly.withColumn("year_ratio", F.col("median_price") / F.first("median_price").over(year_before))
