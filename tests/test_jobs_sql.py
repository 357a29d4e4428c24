"""Each job against its SQL statement, on the small tables and on the dirty
copy (nulls, repeated rows, repeated keys)."""

import pytest

from pmqc.plans import audit, carbon, elements, episodes, extraction, inventory, ions, network, pm, profiles
from tests.oracle import assert_same

SK = ["stationcode", "time"]
CASES = [
    (carbon.carbon_ratios, carbon.CARBON_RATIOS_SQL, SK),
    (carbon.strict_carbon, carbon.STRICT_CARBON_SQL, SK),
    (carbon.strict_carbon_pass_counts, carbon.STRICT_CARBON_PASS_COUNTS_SQL, ["stationcode"]),
    (carbon.carbon_rule_retention, carbon.CARBON_RULE_RETENTION_SQL, ["stationcode", "rule"]),
    (carbon.oc_adjusted, carbon.OC_ADJUSTED_SQL, SK),
    (carbon.strict_carbon_correlation, carbon.STRICT_CARBON_CORRELATION_SQL, ["stationcode", "col_a", "col_b"]),
    (carbon.impute_ec, carbon.IMPUTE_EC_SQL, SK),
    (carbon.carbon_training_labels, carbon.CARBON_TRAINING_LABELS_SQL, SK),
    (carbon.label_counts, carbon.LABEL_COUNTS_SQL, ["stationcode", "label"]),
    (carbon.carbon_step_flags, carbon.CARBON_STEP_FLAGS_SQL, SK),
    (ions.ion_balance_measures, ions.ION_BALANCE_MEASURES_SQL, SK),
    (ions.sna_balance_flags, ions.SNA_BALANCE_FLAGS_SQL, SK),
    (ions.charge_ratio_flags, ions.CHARGE_RATIO_FLAGS_SQL, SK),
    (ions.exempt_hours, ions.EXEMPT_HOURS_SQL, SK),
    (ions.sulfate_step_flags, ions.SULFATE_STEP_FLAGS_SQL, SK),
    (ions.regression_residual_flags, ions.REGRESSION_RESIDUAL_FLAGS_SQL, SK),
    (ions.impute_sulfate, ions.IMPUTE_SULFATE_SQL, SK),
    (ions.impute_nitrate_chained, ions.IMPUTE_NITRATE_CHAINED_SQL, SK),
    (ions.ion_imputation_accuracy, ions.ION_IMPUTATION_ACCURACY_SQL, ["stationcode", "target"]),
    (ions.ion_rule_retention, ions.ION_RULE_RETENTION_SQL, ["stationcode", "rule"]),
    (ions.sulfate_gap_hours, ions.SULFATE_GAP_HOURS_SQL, SK),
    (ions.neighbour_spike_flags, ions.NEIGHBOUR_SPIKE_FLAGS_SQL, SK),
    (pm.pm_ratio_flags, pm.PM_RATIO_FLAGS_SQL, SK),
    (pm.pm_step_flags, pm.PM_STEP_FLAGS_SQL, SK),
    (elements.element_range_flags, elements.ELEMENT_RANGE_FLAGS_SQL, ["stationcode", "time", "species"]),
    (elements.element_station_qc, elements.ELEMENT_STATION_QC_SQL, SK),
    (elements.isolated_element_values, elements.ISOLATED_ELEMENT_VALUES_SQL, ["stationcode", "time", "species"]),
    (network.network_qc_summary, network.NETWORK_QC_SUMMARY_SQL, ["stationcode"]),
    (network.monthly_rule_rejections, network.MONTHLY_RULE_REJECTIONS_SQL, ["stationcode", "month"]),
    (extraction.carbon_method_switches, extraction.CARBON_METHOD_SWITCHES_SQL, ["stationcode", "quantity", "time"]),
    (extraction.carbon_method_usage, extraction.CARBON_METHOD_USAGE_SQL, ["stationcode", "month", "quantity", "method"]),
    (profiles.species_completeness, profiles.SPECIES_COMPLETENESS_SQL, ["stationcode", "species"]),
    (profiles.incomplete_hours, profiles.INCOMPLETE_HOURS_SQL, SK),
    (profiles.species_describe, profiles.SPECIES_DESCRIBE_SQL, ["stationcode", "species"]),
    (profiles.species_quantile, profiles.SPECIES_QUANTILE_SQL, ["stationcode", "species"]),
    (profiles.mean_composition, profiles.MEAN_COMPOSITION_SQL, ["stationcode", "species"]),
    (profiles.species_correlation, profiles.SPECIES_CORRELATION_SQL, ["stationcode", "col_a", "col_b"]),
    (profiles.pairwise_fits, profiles.PAIRWISE_FITS_SQL, ["stationcode", "x", "y"]),
    (profiles.species_line_fits, profiles.SPECIES_LINE_FITS_SQL, ["stationcode", "line"]),
    (profiles.box_stats, profiles.BOX_STATS_SQL, ["stationcode", "species"]),
    (profiles.pair_histogram, profiles.PAIR_HISTOGRAM_SQL, ["stationcode", "x_bin", "y_bin"]),
    (profiles.sample_hours, profiles.SAMPLE_HOURS_SQL, SK),
    (profiles.step_changes, profiles.STEP_CHANGES_SQL, SK),
    (profiles.step_profile, profiles.STEP_PROFILE_SQL, ["stationcode", "species"]),
    (profiles.time_gaps, profiles.TIME_GAPS_SQL, SK),
    (profiles.top_hours, profiles.TOP_HOURS_SQL, SK),
    (profiles.rows_at_max, profiles.ROWS_AT_MAX_SQL, SK),
    (profiles.episode_slice, profiles.EPISODE_SLICE_SQL, SK),
    (inventory.qc_code_distribution, inventory.QC_CODE_DISTRIBUTION_SQL, ["month", "qccode"]),
    (inventory.active_stations, inventory.ACTIVE_STATIONS_SQL, ["month", "stationcode"]),
    (inventory.monthly_activity_matrix, inventory.MONTHLY_ACTIVITY_MATRIX_SQL, ["stationcode"]),
    (inventory.station_family_month, inventory.STATION_FAMILY_MONTH_SQL, None),
    (inventory.site_code_matching, inventory.SITE_CODE_MATCHING_SQL, None),
    (audit.reading_intake_audit, audit.READING_INTAKE_AUDIT_SQL, ["stationcode", "month", "outcome"]),
    (episodes.pollution_episodes, episodes.POLLUTION_EPISODES_SQL, ["stationcode", "start_time"]),
    (episodes.spatial_consistency, episodes.SPATIAL_CONSISTENCY_SQL, SK),
    (inventory.site_register_conflicts, inventory.SITE_REGISTER_CONFLICTS_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, rel=1e-7, abs_tol=1e-9, key=key)
