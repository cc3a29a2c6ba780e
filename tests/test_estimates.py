import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, when

from curbline.operators.sampling import stratified_sample
from curbline.operators.sketches import heavy_hitters
from curbline.plans import estimates
from curbline.schema import TICKET_COLUMNS
from curbline.sources.tables import read_year
from tests.support import (
    LARGE_DATA_SETTINGS,
    read_rows,
    collect_sorted_rows,
    settings,
    tickets_of_2017,
)


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_cardinality_estimates(spark, any_dir):
    tickets = read_rows(any_dir, "tickets")
    actual = collect_sorted_rows(estimates.approx_column_cardinality(spark, any_dir))
    assert [name for name, _, _ in actual] == sorted(TICKET_COLUMNS)
    for name, n_non_null, n_estimate in actual:
        values = [ticket[name] for ticket in tickets if ticket[name] is not None]
        assert n_non_null == len(values)
        assert close(n_estimate, len(set(values))) and bool(n_estimate) == bool(values)


def test_vehicle_estimates_per_month_and_year(spark, any_dir):
    vehicles_by_group = defaultdict(list)
    for ticket in tickets_of_2017(any_dir):
        vehicle = (ticket["plate_id"], ticket["registration_state"])
        if None not in vehicle and ticket["violation_precinct"]:
            for month in (0, ticket["issue_date"].month):
                vehicles_by_group[ticket["violation_precinct"], month].append(vehicle)

    actual = collect_sorted_rows(estimates.approx_vehicles_per_precinct(spark, any_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(rows)) for key, rows in vehicles_by_group.items()
    )
    assert all(close(row[3], len(set(vehicles_by_group[row[:2]]))) for row in actual)


def assert_heavy_hitters(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {value for value, n in exact_counts.items() if 1000 * n >= total} <= set(
        estimated_counts
    )
    for value, estimate in estimated_counts.items():
        assert 2000 * exact_counts[value] >= total
        assert 2000 * abs(estimate - exact_counts[value]) <= total


def test_approx_heavy_plates(spark, any_dir):
    plates = [ticket["plate_id"] for ticket in read_rows(any_dir, "tickets")]
    estimated_counts = dict(
        collect_sorted_rows(estimates.approx_heavy_plates(spark, any_dir))
    )
    assert_heavy_hitters(
        estimated_counts, Counter(plate for plate in plates if plate is not None)
    )


def test_heavy_hitters_finds_values_at_threshold_in_long_tailed_data(spark):
    def id_to_value(i):
        return i % 1000 if i % 1000 < 20 else i

    df = spark.range(0, 300_000, numPartitions=7).select(
        when(col("id") % 1000 < 20, col("id") % 1000).otherwise(col("id")).alias("v")
    )
    estimated_counts = dict(collect_sorted_rows(heavy_hitters(df, "v", 1000)))
    assert_heavy_hitters(estimated_counts, Counter(map(id_to_value, range(300_000))))


def test_sample_sizes_weights_and_balance(spark, any_dir):
    population = {tuple(ticket.values()) for ticket in tickets_of_2017(any_dir)}
    stratum_sizes = Counter(row[4] for row in population)
    expected_sizes = {code: math.ceil(n / 20) for code, n in stratum_sizes.items()}
    sample = collect_sorted_rows(estimates.stratified_ticket_sample(spark, any_dir))

    assert len({row[:-1] for row in sample} & population) == len(sample)
    assert Counter(row[4] for row in sample) == expected_sizes
    assert all(
        row[-1] == stratum_sizes[row[4]] / expected_sizes[row[4]] for row in sample
    )
    for month, n in Counter(row[3].month for row in population).items():
        weight = sum(row[-1] for row in sample if row[3].month == month)
        assert abs(weight - n) / len(population) <= 2 / math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_partitioning_or_duplicates(spark, awkward_dir):
    tickets_df = read_year(spark, awkward_dir, 2017)
    sample = collect_sorted_rows(
        stratified_sample(tickets_df, "violation_code", 20, seed=1)
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        duplicated_df = tickets_df.union(tickets_df).repartition(5, "plate_id")
        assert (
            collect_sorted_rows(
                stratified_sample(duplicated_df, "violation_code", 20, seed=1)
            )
            == sample
        )
    assert (
        collect_sorted_rows(stratified_sample(tickets_df, "violation_code", 20, seed=2))
        != sample
    )


@pytest.mark.parametrize("one_in", [1, 2, 20])
def test_sampling_is_uniform_within_stratum(spark, one_in):
    n_strata, stratum_size = 4000, 5
    df = spark.range(n_strata * stratum_size).select(
        floor(col("id") / stratum_size).alias("s"),
        (col("id") % stratum_size).alias("member"),
    )
    sample_counts = Counter(
        row[1]
        for row in collect_sorted_rows(stratified_sample(df, "s", one_in, seed=0))
    )
    inclusion_prob = math.ceil(stratum_size / one_in) / stratum_size
    for member in range(stratum_size):
        assert sample_counts[member] / n_strata == pytest.approx(
            inclusion_prob, abs=0.03
        )
