"""Every job that has reference SQL gives the same rows as DuckDB at sf0.01."""

import pytest

from compare import compare, duck
from seqgrid.plans import arrays, calculator, matrices, numbers, operations, players, reference_sql, sessions

JOBS = {
    **{n: getattr(arrays, n) for n in [
        "array_ingest", "array_stats_report", "array_frequency_report", "array_reverse_export",
        "array_duplicate_report", "array_parity_export", "sort_values", "power_sums", "value_stats_by_program",
        "global_median", "value_counts_global", "global_duplicate_counts", "global_value_ranks", "sequence_length_histogram",
        "submission_resubmits"]},
    **{n: getattr(matrices, n) for n in ["matrix_ingest", "matrix_transpose_export", "matrix_shape_profile"]},
    **{n: getattr(numbers, n) for n in [
        "number_ingest", "binary_strings", "even_check", "perfect_check", "strong_check", "fibonacci_values",
        "digit_sum_values", "number_classification", "bit_profile", "digit_sum_histogram"]},
    **{n: getattr(calculator, n) for n in ["calculator_results", "arithmetic_audit"]},
    **{n: getattr(sessions, n) for n in [
        "key_log_ingest", "session_boards", "late_arrivals_report", "delivery_duplicates_report",
        "tick_gap_report", "keycode_profile", "daily_activity"]},
    "player_retention": players.player_retention,
    **{n: getattr(operations, n) for n in ["peak_concurrency", "frame_pacing", "feed_quality_daily"]},
}


def test_every_sql_has_a_job():
    assert set(reference_sql.QUERIES) == set(JOBS)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    import os
    data_dir = os.path.join(data_root, request.param)
    return data_dir, duck(data_dir)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql(spark, scale, name):
    data_dir, con = scale
    n, diff = compare(JOBS[name](spark, data_dir), con, reference_sql.QUERIES[name])
    assert not diff, diff
