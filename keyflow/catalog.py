"""All named jobs by name, for the command line."""

from __future__ import annotations

from keyflow.plans import bars, codecs, combined, electronic, milestones, operations, order_text, unified, users
from keyflow.streaming import queries as streaming


def _public(module) -> dict:
    names = getattr(module, "__all__", None) or [
        n for n in dir(module) if not n.startswith("_") and callable(getattr(module, n))
        and getattr(getattr(module, n), "__module__", "") == module.__name__]
    return {n: getattr(module, n) for n in names}


_JOB_NAMES = {
    electronic: ["electronic_log_scan", "product_key_mismatches", "order_retry_copies", "product_price_totals",
                 "product_running_totals", "coalesced_total_updates", "product_total_cents",
                 "product_totals_as_of", "top_products_per_day", "hourly_window_totals", "hourly_final_totals",
                 "hourly_final_totals_by_order_time", "window_rekey", "late_order_records",
                 "late_record_counts", "order_time_assignment", "processor_store_totals",
                 "periodic_price_snapshots", "tap_metrics", "partition_clock_lag", "product_order_gaps",
                 "window_drop_comparison"],
    order_text: ["order_separation", "order_text_classify", "latest_order_numbers", "latest_order_changelog",
                 "order_table_materialize", "order_separation_strict"],
    users: ["current_users", "user_changelog", "user_versions", "users_as_of", "user_key_mismatches",
            "user_spend_totals", "user_order_activity", "user_table_materialize", "user_churn_daily",
            "user_order_sessions"],
    combined: ["order_interval_pairs", "appliance_user_asof", "combined_orders", "combined_order_miss_rate",
               "combined_order_backfill"],
    milestones: ["product_sales_milestones"],
    bars: ["daily_price_bars"],
    unified: ["unified_order_table"],
    operations: ["log_quality_report", "resume_positions", "product_totals_upsert"],
    codecs: ["log_sink_roundtrip", "totals_log_codec", "wire_order_export", "wire_order_ingest"],
}

JOBS = {name: getattr(module, name) for module, names in _JOB_NAMES.items() for name in names}
JOBS.update(_public(streaming))
