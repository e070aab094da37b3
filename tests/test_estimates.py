"""Test approximate and model-based queries: exact outputs against reference SQL, estimates against ground truth."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, variance

import numpy as np
import pytest

from carbontally.domain import MODES, OFFICE_SITES
from carbontally.feeds import PURCHASES, TRIPS
from carbontally.jobs.estimates import estimate_delivery
from carbontally.models.equipment import predict_types
from carbontally.models.registry import load_model, model_card_table
from carbontally.plans.estimates import completeness, predictions, sketches
from carbontally.sources.inbox import read_inbox
from tests.builders import (
    FLIGHT_TONNES,
    write_feed_files,
    make_df,
    person,
    purchase,
    trip,
    write_tables,
)
from tests.comparison import assert_same_rows, query_expected_rows


def group_values_by_key(rows):
    """Collect the last field of each row into lists, keyed by the preceding fields."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def read_model_metrics(warehouse, model_name):
    return dict(
        model_card_table(warehouse, model_name)
        .read()
        .select("metric", "value")
        .collect()
    )


def error_ratio_to_baseline(held_out, training_labels):
    """Return the error count of the (label, prediction) pairs divided by that of a majority-class baseline."""
    ((majority_class, _),) = Counter(training_labels).most_common(1)
    return sum(label != prediction for label, prediction in held_out) / sum(
        label != majority_class for label, _ in held_out
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_traveller_counts_are_within_tolerance_at_every_cube_level(
    spark, tables_dir
):
    exact_counts = query_expected_rows(
        tables_dir,
        """SELECT site, strftime(file_date, '%Y-%m') AS periode, count(DISTINCT id_personnel)
        FROM trip_feed WHERE id_personnel IS NOT NULL GROUP BY CUBE (site, periode)""",
    )
    estimates = {
        row[:2]: row.travellers
        for row in sketches.approx_active_travellers(spark, tables_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.03, abs=1
    )


def test_audit_sample_depends_on_seed_but_not_row_order(
    spark, sample_dir, sample_warehouse
):
    def collect_sample(source, seed):
        return {
            row[:3]
            for row in sketches.audit_sample(spark, source, size=5, seed=seed).collect()
        }

    assert (
        collect_sample(sample_dir, 1)
        == collect_sample(sample_warehouse.folder, 1)
        != collect_sample(sample_warehouse.folder, 2)
    )


def get_purchases_with_model(tables_dir):
    """Return the model, declared type and catalogue status of each purchase that specifies a model."""
    rows = query_expected_rows(
        tables_dir,
        "SELECT modele, type_materiel, basis FROM $equipment_emissions WHERE basis IN ('model', 'unknown')",
    )
    return [
        (model, label if label and label.strip() else None, basis == "model")
        for model, label, basis in rows
    ]


def test_type_imputation_beats_baseline_on_uncatalogued_models(
    spark, sample_dir, warehouse
):
    purchases = get_purchases_with_model(sample_dir)
    result = predictions.equipment_type_imputation(
        spark, sample_dir, warehouse.folder
    ).collect()
    predicted_types = {row.modele: row.predicted_type for row in result}
    held_out = [
        (label, predicted_types[model])
        for model, label, catalogued in purchases
        if label and not catalogued
    ]

    assert {(row.modele,): row.blank_rows for row in result} == {
        model: labels.count(None)
        for model, labels in group_values_by_key(row[:2] for row in purchases).items()
    }
    assert (
        error_ratio_to_baseline(
            held_out,
            [label for _, label, catalogued in purchases if label and catalogued],
        )
        <= 1 / 2
    )
    assert read_model_metrics(warehouse, "equipment_type")["accuracy"] == pytest.approx(
        fmean(a == b for a, b in held_out)
    )
    model_names_df = make_df(
        spark, "modele string", [(model,) for model in predicted_types]
    )
    assert (
        dict(
            predict_types(
                load_model(warehouse, "equipment_type"), model_names_df
            ).collect()
        )
        == predicted_types
    )


def test_impact_regression_beats_baseline_on_held_out_models(
    spark, sample_dir, warehouse
):
    catalogue = query_expected_rows(
        sample_dir,
        "SELECT modele, row_no, impact FROM equipment_catalogue ORDER BY row_no DESC",
    )
    catalogue_by_model = {
        model: (row_no, impact) for model, row_no, impact in catalogue
    }
    result = predictions.unknown_model_impact(
        spark, sample_dir, warehouse.folder
    ).collect()

    assert {row.modele: row.purchases for row in result} == Counter(
        row[0] for row in get_purchases_with_model(sample_dir)
    )
    for row in result:
        row_no, impact = catalogue_by_model.get(row.modele, (None, None))
        assert row.split == (
            "unknown" if not impact or impact < 0 else "train" if row_no % 5 else "test"
        )
        assert 0 < row.predicted_kg < math.inf

    log_impacts = {
        row.modele: math.log(catalogue_by_model[row.modele][1])
        for row in result
        if row.split != "unknown"
    }
    train_mean = fmean(
        log_impacts[row.modele] for row in result if row.split == "train"
    )
    test_rows = [row for row in result if row.split == "test"]
    log_mae = fmean(
        abs(math.log(row.predicted_kg) - log_impacts[row.modele]) for row in test_rows
    )
    assert (
        log_mae
        <= fmean(abs(train_mean - log_impacts[row.modele]) for row in test_rows) / 2
    )
    assert read_model_metrics(warehouse, "equipment_impact")[
        "log_error"
    ] == pytest.approx(log_mae)


def test_mode_imputation_beats_baseline_on_temporal_holdout(
    spark, sample_dir, warehouse
):
    trips = query_expected_rows(
        sample_dir,
        """SELECT ville_depart, ville_destination, transport, file_date >= '2024-11-01'
        FROM trip_feed JOIN $route_distances USING (ville_depart, ville_destination) WHERE distance_km NOTNULL""",
    )
    result = predictions.transport_mode_imputation(
        spark, sample_dir, warehouse.folder
    ).collect()
    predicted_modes = {row[:2]: row.predicted_mode for row in result}
    held_out = [
        (mode, predicted_modes[origin, destination])
        for origin, destination, mode, is_test in trips
        if is_test and mode in MODES
    ]

    assert {row[:2]: row.unlabelled_rows for row in result} == {
        route: sum(mode not in MODES for mode in modes)
        for route, modes in group_values_by_key(row[:3] for row in trips).items()
    }
    assert all(
        row.predicted_mode in MODES and 0 <= row.probability <= 1 for row in result
    )
    assert (
        error_ratio_to_baseline(
            held_out,
            [mode for _, _, mode, is_test in trips if not is_test and mode in MODES],
        )
        <= 2 / 3
    )
    assert read_model_metrics(warehouse, "transport_mode")["accuracy"] == pytest.approx(
        fmean(a == b for a, b in held_out)
    )


@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (predictions.equipment_type_imputation, "predicted_type"),
        (predictions.unknown_model_impact, "predicted_kg"),
        (predictions.transport_mode_imputation, "predicted_mode"),
        (predictions.traveller_segments, "segment"),
    ],
)
def test_models_handle_edge_cases_and_minimal_or_empty_training_sets(
    spark, tmp_path, awkward_dir, query, estimate
):
    trips = [trip(trip_id) for trip_id in "ABC"]
    one_example_dir = write_tables(
        tmp_path / "one",
        trip_feed=trips,
        purchase_feed=[purchase("P")],
        staff=[person("E1")],
    )
    no_examples_dir = write_tables(
        tmp_path / "none",
        trip_feed=[trip("T", transport=None)],
        purchase_feed=[purchase("P", modele="Omega")],
    )
    for input_dir in (awkward_dir, one_example_dir):
        estimates = [row[estimate] for row in query(spark, input_dir).collect()]
        assert estimates and None not in estimates
    assert all(row[estimate] is None for row in query(spark, no_examples_dir).collect())


def test_inventory_recovers_total_despite_missing_and_corrupt_data(spark, tmp_path):
    rng = random.Random(5)
    days = [date(2024, 1, 1) + timedelta(i) for i in range(140)]
    journeys = [
        ("Avion", "Berlin"),
        ("Avion", "Berlin"),
        ("Train", "Berlin"),
        ("Train", "Lille"),
        ("Taxi", "Paris"),
    ]
    trips = [
        trip(f"{day} {i}", day, transport=mode, ville_destination=city)
        for day in days
        for i, (mode, city) in enumerate(rng.choices(journeys, k=rng.randint(8, 14)))
    ]
    purchases = [
        purchase(f"{day} {i}", day) for day in days for i in range(rng.randint(3, 6))
    ]
    missing_days = set(rng.sample(days[1:-1], 14))

    def inject_faults(records, *faults):
        return [
            {**row, **rng.choice([{}] * 8 + list(faults))}
            for row in records
            if row["file_date"] not in missing_days
        ]

    complete_dir = write_tables(
        tmp_path / "whole", trip_feed=trips, purchase_feed=purchases
    )
    incomplete_dir = write_tables(
        tmp_path / "gappy",
        trip_feed=inject_faults(trips, {"transport": None}, {"ville_depart": "Pariss"}),
        purchase_feed=inject_faults(purchases, {"modele": "Alpha 2"}),
    )
    ((true_total,),) = query_expected_rows(
        complete_dir,
        "SELECT (SELECT sum(ges) FROM $trip_emissions) + (SELECT sum(ges) FROM $equipment_emissions)",
    )
    (site,) = completeness.gap_filled_inventory(
        spark, incomplete_dir, until=days[-1]
    ).collect()

    assert site.measured_ges < 0.85 * true_total and site.missing_files == 2 * len(
        missing_days
    )
    assert (
        min(
            site.unknown_mode_ges,
            site.unresolved_city_ges,
            site.unknown_model_ges,
            site.missing_file_ges,
        )
        > 0
    )
    assert (
        0.95 * true_total
        < site.low_ges
        < true_total
        < site.high_ges
        < 1.05 * true_total
    )


def test_inventory_covers_every_office_with_ordered_bounds(spark, awkward_dir):
    sites = completeness.gap_filled_inventory(spark, awkward_dir).collect()
    assert len(sites) == 6 and all(
        0 < row.measured_ges <= row.low_ges <= row.ges <= row.high_ges for row in sites
    )


def test_inventory_imputes_missing_weekday_month_and_feed(spark, tmp_path):
    rng = random.Random(6)
    days = [date(2024, 1, 1) + timedelta(i) for i in range(366)]
    delivery_filters = {
        "PARIS": lambda day: True,
        "BERLIN": lambda day: day.weekday() != 0,
        "LONDON": lambda day: day.month != 12,
        "NEWYORK": lambda day: False,
    }
    trips = [
        trip(f"{site} {day} {n}", day, site)
        for site in delivery_filters
        for day in days
        for n in range(rng.randint(3, 7))
    ]
    purchases = [
        purchase(f"{site} {day} {n}", day, site)
        for site in delivery_filters
        for day in days
        for n in range(2)
    ]
    delivered_trips = [
        row for row in trips if delivery_filters[row["site"]](row["file_date"])
    ]
    staff = [person(site, site=site) for site in delivery_filters]
    input_dir = write_tables(
        tmp_path, trip_feed=delivered_trips, purchase_feed=purchases, staff=staff
    )
    sites = {
        row.site: row
        for row in completeness.gap_filled_inventory(spark, input_dir).collect()
    }

    expected_missing_files = {"PARIS": 0, "BERLIN": 53, "LONDON": 31, "NEWYORK": 366}
    assert {
        site: row.missing_files for site, row in sites.items()
    } == expected_missing_files
    for site, row in sites.items():
        true_total = (
            FLIGHT_TONNES * sum(record["site"] == site for record in trips) + 366 * 0.4
        )
        assert (
            row.low_ges - 1e-6 <= true_total <= row.high_ges + 1e-6
            and row.ges == pytest.approx(true_total, rel=0.05)
        )


def test_backtest_meets_accuracy_and_interval_coverage_targets(spark, sample_dir):
    per_file_sql = """WITH trips AS (FROM trip_feed), purchases AS (FROM purchase_feed)
        SELECT site, file_date, coalesce(sum(ges), 0), coalesce(sum(ges * ges), 0) FROM $priced_{}s
        WHERE year(file_date) = 2024 GROUP BY ALL"""
    file_stats_by_trial = group_values_by_key(
        (feed, site, outage, (1, tonnes, sum_squares))
        for feed in ("trip", "purchase")
        for site, day, tonnes, sum_squares in query_expected_rows(
            sample_dir, per_file_sql.format(feed)
        )
        for outage, in_outage in (
            ("mondays", day.weekday() == 0),
            ("december", day.month == 12),
            ("year", True),
        )
        if in_outage and site in OFFICE_SITES
    )
    held_out_totals = [
        (*trial, *map(sum, zip(*file_stats)))
        for trial, file_stats in file_stats_by_trial.items()
    ]
    trials = completeness.outage_backtest(spark, sample_dir).collect()

    assert_same_rows([row[:5] for row in trials], [row[:5] for row in held_out_totals])
    for outage, rel_tolerance in (("mondays", 0.2), ("december", 0.2), ("year", 0.5)):
        tolerance = sum(
            rel_tolerance * tonnes + 2 * sum_squares**0.5
            for *_, outage_type, _, tonnes, sum_squares in held_out_totals
            if outage_type == outage
        )
        outage_trials = [row for row in trials if row.outage == outage]
        assert (
            sum(abs(row.estimated_ges - row.true_ges) for row in outage_trials)
            <= tolerance
        )
        assert sum(row.high_ges - row.low_ges for row in outage_trials) <= 6 * tolerance
        assert (
            fmean(row.low_ges <= row.true_ges <= row.high_ges for row in outage_trials)
            >= 2 / 3
        )


def test_saved_models_impute_missing_emissions_in_delivery(
    spark, tmp_path, warehouse, lookups
):
    trips = [
        trip("T1"),
        trip("T2", transport=None, aller_retour="oui"),
        trip("T3", ville_destination="?", transport=None),
    ]
    write_feed_files(tmp_path / "inbox", TRIPS, *trips)
    delivery = read_inbox(
        spark,
        write_feed_files(
            tmp_path / "inbox",
            PURCHASES,
            purchase("P1"),
            purchase(None, modele="Alpha 2"),
        ),
    )
    without_models_df = estimate_delivery(delivery, warehouse, lookups).select(
        "key_1", "predicted_label", "estimated_ges"
    )
    assert_same_rows(
        without_models_df,
        [("Paris", None, None), ("Alpha 1", None, 0.0), ("Alpha 2", None, None)],
    )

    history_dir = write_tables(
        tmp_path / "history", trip_feed=[trip("T0")], purchase_feed=[purchase("P0")]
    )
    for fit in (
        predictions.transport_mode_imputation,
        predictions.equipment_type_imputation,
        predictions.unknown_model_impact,
    ):
        fit(spark, history_dir, warehouse.folder)
    assert_same_rows(
        estimate_delivery(delivery, warehouse, lookups),
        [
            ("trip", "Paris", "Berlin", 1, "Avion", None, 2 * FLIGHT_TONNES),
            ("purchase", "Alpha 1", None, 0, "PC portable", 200.0, 0.0),
            ("purchase", "Alpha 2", None, 1, "PC portable", 200.0, 0.2),
        ],
    )
