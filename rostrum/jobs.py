"""Registry of the library's jobs, indexed by area and by name."""

from __future__ import annotations

from rostrum.plans.cleaning.clean import (
    approx_medians,
    clean_entries,
    impute_exact_medians,
    parse_lap_times,
)
from rostrum.plans.cleaning.profile import (
    approx_category_counts,
    conversion_failures,
    drop_sparse_columns,
    missing_marker_counts,
)
from rostrum.plans.cleaning.refresh import refresh_cleaned_entries
from rostrum.plans.cleaning.wide import clean_wide_export
from rostrum.plans.deliveries.audit import csv_delivery_audit, csv_infer_types
from rostrum.plans.deliveries.export import csv_export_round_trip
from rostrum.plans.deliveries.keyless import split_keyless_export
from rostrum.plans.deliveries.load import csv_load_entries
from rostrum.plans.evaluation.classes import (
    class_report,
    classification_metrics,
    model_agreement,
)
from rostrum.plans.evaluation.scores import (
    best_threshold,
    metrics_by_constructor_nationality,
    race_podium_picks,
    roc_auc_binned,
    roc_auc_exact,
    roc_curve,
)
from rostrum.plans.exploration.correlations import (
    correlation_matrix,
    correlation_pairs,
    correlation_screen,
    label_correlations,
    variance_inflation,
)
from rostrum.plans.exploration.drift import feature_drift
from rostrum.plans.exploration.frequencies import (
    frequency_report,
    podium_rate_by_category,
)
from rostrum.plans.merging.audit import source_key_audit
from rostrum.plans.merging.merge import (
    merge_keep_unmatched,
    merge_loss_by_season,
    merge_source_tables,
    podium_nationalities_from_sources,
)
from rostrum.plans.merging.upsert import upsert_race_results
from rostrum.plans.modelling.backtest import season_backtest
from rostrum.plans.modelling.forecast import sources_to_podium_forecast
from rostrum.plans.modelling.scoring import score_new_entries
from rostrum.plans.modelling.searches import tune_forest, tune_logistic, tune_svm
from rostrum.plans.modelling.single_fits import (
    forest_importances,
    forest_predictions,
    logistic_coefficients,
    logistic_predictions,
    svm_coefficients,
    svm_predictions,
)
from rostrum.plans.modelling.studies import (
    compare_model_families,
    forest_study,
    logistic_study,
    svm_study,
)
from rostrum.plans.modelling.winners import log_tuned_predictions, winner_parameters
from rostrum.plans.modelling.yardsticks import grid_baseline, logistic_calibration
from rostrum.plans.preparation.checks import (
    column_roles,
    unseen_categories,
    validate_model_input,
)
from rostrum.plans.preparation.features import (
    approx_quartiles,
    category_vocabulary,
    one_hot_encode,
    prepare_feature_table,
    robust_scale,
    train_fitted_features,
)
from rostrum.plans.preparation.labels import index_label, split_and_folds
from rostrum.streaming.deliveries import stream_csv_ingest
from rostrum.streaming.entries import stream_clean_entries, stream_score_entries
from rostrum.streaming.frequencies import stream_frequency_report
from rostrum.streaming.merging import stream_match_qualifying, stream_merge_results
from rostrum.streaming.monitors import (
    stream_missing_marker_monitor,
    stream_model_metrics,
)

AREAS = {
    "merging": (
        merge_source_tables,
        source_key_audit,
        merge_keep_unmatched,
        merge_loss_by_season,
        upsert_race_results,
        podium_nationalities_from_sources,
    ),
    "deliveries": (
        csv_load_entries,
        csv_delivery_audit,
        csv_infer_types,
        csv_export_round_trip,
        split_keyless_export,
    ),
    "cleaning": (
        clean_entries,
        clean_wide_export,
        refresh_cleaned_entries,
        missing_marker_counts,
        drop_sparse_columns,
        parse_lap_times,
        conversion_failures,
        impute_exact_medians,
        approx_medians,
        approx_category_counts,
    ),
    "exploration": (
        frequency_report,
        correlation_screen,
        podium_rate_by_category,
        correlation_matrix,
        correlation_pairs,
        label_correlations,
        variance_inflation,
        feature_drift,
    ),
    "preparation": (
        prepare_feature_table,
        validate_model_input,
        column_roles,
        robust_scale,
        approx_quartiles,
        category_vocabulary,
        one_hot_encode,
        index_label,
        split_and_folds,
        train_fitted_features,
        unseen_categories,
    ),
    "modelling": (
        logistic_study,
        forest_study,
        svm_study,
        compare_model_families,
        sources_to_podium_forecast,
        logistic_coefficients,
        svm_coefficients,
        forest_importances,
        logistic_predictions,
        forest_predictions,
        svm_predictions,
        tune_logistic,
        tune_forest,
        tune_svm,
        winner_parameters,
        score_new_entries,
        log_tuned_predictions,
        season_backtest,
        grid_baseline,
        logistic_calibration,
    ),
    "evaluation": (
        classification_metrics,
        class_report,
        roc_auc_exact,
        roc_auc_binned,
        roc_curve,
        best_threshold,
        metrics_by_constructor_nationality,
        model_agreement,
        race_podium_picks,
    ),
    "streaming": (
        stream_csv_ingest,
        stream_merge_results,
        stream_match_qualifying,
        stream_clean_entries,
        stream_frequency_report,
        stream_missing_marker_monitor,
        stream_score_entries,
        stream_model_metrics,
    ),
}
JOBS = {job.__name__: job for jobs in AREAS.values() for job in jobs}
