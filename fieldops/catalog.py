"""Registry of CLI jobs. Each job takes a SparkSession and an input folder and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fieldops.ml import (
    baselines,
    clustering,
    datasets,
    demand,
    drift,
    forecasts,
    predictions,
)
from fieldops.ml import jobs as model_jobs
from fieldops.plans import (
    cleaning,
    etl,
    exports,
    features,
    incremental,
    intake,
    lookup_versions,
    refresh,
    staging,
    workload,
)
from fieldops.reports import (
    crews,
    kpis,
    load_quality,
    lookup_quality,
    maps,
    orders,
    responses,
)
from fieldops.streaming import bursts
from fieldops.streaming import intake as live_intake
from fieldops.streaming import totals as live_totals
from fieldops.streaming import visits as live_visits

_JOBS = (
    intake.ingest_workbooks,
    intake.read_order_csv,
    intake.parse_csv_orders,
    intake.unify_from_workbooks,
    intake.unify_from_csv_files,
    intake.file_intake_report,
    lookup_versions.ingest_lookup_workbooks,
    lookup_versions.lookup_id_history,
    staging.stage_orders,
    staging.stage_lookup_sheet,
    staging.split_lookup_sheet,
    cleaning.conform_orders,
    cleaning.repair_timeline,
    workload.crew_workload,
    workload.city_failures,
    etl.commercial_etl,
    etl.emergency_etl,
    etl.unify_orders,
    etl.unify_missing_channel,
    exports.export_unified_csv,
    exports.export_fixed_decimals,
    features.build_features,
    features.group_median_durations,
    features.travel_sigma_filter,
    incremental.incremental_refresh,
    refresh.rehearse_refresh,
    refresh.full_refresh,
    kpis.city_month_kpis,
    kpis.kpi_cube,
    kpis.top_crews_by_month,
    kpis.worst_cities_by_month,
    kpis.city_profiles,
    orders.rolling_failure_rate,
    orders.demand_by_weekday_hour,
    orders.repeat_visit_rates,
    orders.daily_backlog,
    orders.approx_distinct_orders,
    orders.frequent_failure_patterns,
    responses.response_outlier_audit,
    responses.slowest_responses,
    responses.approx_response_quantiles,
    responses.converged_response_caps,
    crews.service_time_percentiles,
    crews.crew_busy_time,
    crews.crew_double_bookings,
    crews.crew_time_against_typical,
    crews.crew_territories,
    maps.city_map_layer,
    maps.failure_hotspots,
    load_quality.timeline_repair_audit,
    load_quality.row_funnel,
    load_quality.daily_load_quality,
    lookup_quality.null_safe_lookup_fanout,
    lookup_quality.unify_with_legacy_lookups,
    lookup_quality.lookup_sheet_audit,
    lookup_quality.quarantine_unknown_labels,
    lookup_quality.suggest_label_fixes,
    datasets.class_distribution,
    datasets.balance_classes,
    datasets.holdout_split,
    datasets.impute_and_standardize,
    datasets.one_hot_encode,
    baselines.regression_metrics,
    baselines.classification_report,
    model_jobs.service_duration_model,
    model_jobs.effectiveness_model,
    model_jobs.response_time_model,
    model_jobs.ideal_time_model,
    model_jobs.travel_time_model,
    model_jobs.travel_time_grid_search,
    predictions.predict_orders,
    predictions.rescore_orders,
    predictions.model_feature_importance,
    predictions.model_scorecard,
    drift.feature_drift_report,
    demand.order_demand_forecast,
    forecasts.score_with_saved_model,
    forecasts.ideal_time_outlook,
    forecasts.delay_risk_model,
    forecasts.duration_model_backtest,
    clustering.cluster_regions,
    clustering.cluster_visits,
    clustering.city_pattern_mix,
    live_intake.stream_csv_intake,
    live_visits.stream_enrich_orders,
    live_visits.stream_dedup_visits,
    live_visits.stream_score_ideal_time,
    live_totals.stream_city_failures,
    live_totals.stream_crew_workload,
    live_totals.stream_order_status,
    live_totals.stream_response_breaches,
    bursts.stream_emergency_bursts,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
