"""The job registry and a command-line runner.

``python -m tidemart.jobs <job> <input folder> <output folder> [--format parquet|json|upsert]``
runs one job over the raw tables in the input folder and writes its result to a new
folder. Jobs in ``ROUTES`` write one folder for each destination, those in ``DATED`` one for
each day. ``--strict`` makes ``validated_changes`` fail on the first invalid event. With ``upsert``, the fact
tables in ``KEYS`` are written as keyed records, ready for an upsert topic. ``--replace`` publishes the result
as a new version of the table at the output, which may exist: ``lexicon_load`` replaces the stored word list so.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.times import ms_date
from tidemart.plans import (change_log, dimensions, profiles, search, trade_facts, trade_history, trade_reports,
                            trade_summaries, traffic)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "ods_ingest": change_log.ods_ingest,
    "dim_maintain": dimensions.dim_maintain,
    "dwd_routed_facts": change_log.dwd_routed_facts,
    "dwd_traffic_split": traffic.dwd_traffic_split,
    "dwd_comment": trade_facts.dwd_comment,
    "dwd_cart_add": trade_facts.dwd_cart_add,
    "dwd_order_detail": trade_facts.dwd_order_detail,
    "dwd_order_cancel": trade_facts.dwd_order_cancel,
    "dwd_payment_success": trade_facts.dwd_payment_success,
    "dwd_order_refund": trade_facts.dwd_order_refund,
    "dwd_refund_success": trade_facts.dwd_refund_success,
    "dwd_comment_order": trade_facts.dwd_comment_order,
    "cart_state": trade_facts.cart_state,
    "dws_traffic_overview": traffic.dws_traffic_overview,
    "dws_home_detail_uv": traffic.dws_home_detail_uv,
    "dws_user_login": traffic.dws_user_login,
    "dws_search_keywords": search.dws_search_keywords,
    "dws_cart_users": trade_summaries.dws_cart_users,
    "dws_province_orders": trade_summaries.dws_province_orders,
    "dws_sku_orders": trade_summaries.dws_sku_orders,
    "dws_sku_orders_arrival_time": trade_summaries.dws_sku_orders_arrival_time,
    "cdc_validate": change_log.cdc_validate,
    "order_status_transitions": change_log.order_status_transitions,
    "dim_row_counts": dimensions.dim_row_counts,
    "dim_scan_first_rows": dimensions.dim_scan_first_rows,
    "dim_get_by_keys": trade_reports.dim_get_by_keys,
    "late_row_flags": traffic.late_row_flags,
    "repair_new_visitor_ttl": traffic.repair_new_visitor_ttl,
    "search_keyword_tokens": search.search_keyword_tokens,
    "lexicon_load": search.lexicon_load,
    "lexicon_match_search_terms": search.lexicon_match_search_terms,
    "order_line_lifecycle": trade_reports.order_line_lifecycle,
    "daily_trade_summary": trade_reports.daily_trade_summary,
    "province_daily_sales": trade_reports.province_daily_sales,
    "sku_daily_sales": trade_reports.sku_daily_sales,
    "category_daily_sales": trade_reports.category_daily_sales,
    "user_order_summary": trade_reports.user_order_summary,
    "refund_rate_by_sku": trade_reports.refund_rate_by_sku,
    "comment_rating_by_sku": trade_reports.comment_rating_by_sku,
    "payment_type_daily": trade_reports.payment_type_daily,
    "cart_open_lines": trade_reports.cart_open_lines,
    "cdc_event_audit": change_log.cdc_event_audit,
    "redelivered_events": change_log.redelivered_events,
    "traffic_daily_channel_uv": traffic.traffic_daily_channel_uv,
    "keyword_daily_top10": search.keyword_daily_top10,
    "page_path_transitions": traffic.page_path_transitions,
    "device_daily_activity": traffic.device_daily_activity,
    "error_log_daily": traffic.error_log_daily,
    "app_start_daily": traffic.app_start_daily,
    "display_impressions_daily": traffic.display_impressions_daily,
    "action_counts_daily": traffic.action_counts_daily,
    "new_visitor_daily": traffic.new_visitor_daily,
    "order_funnel_daily": traffic.order_funnel_daily,
    "dirty_log_hourly": traffic.dirty_log_hourly,
    "dim_lookup_misses": trade_reports.dim_lookup_misses,
    "order_total_check": trade_reports.order_total_check,
    "daily_device_uv_approx": traffic.daily_device_uv_approx,
    "province_order_amount_quantiles": trade_reports.province_order_amount_quantiles,
    "user_zodiac_tag": trade_reports.user_zodiac_tag,
    "user_profile_clean": profiles.user_profile_clean,
    "user_time_slot_activity": profiles.user_time_slot_activity,
    "user_behavior_preferences": profiles.user_behavior_preferences,
    "shop_table_replica": change_log.shop_table_replica,
    "dim_history": dimensions.dim_history,
    "device_retention": traffic.device_retention,
    "search_word_conversion": search.search_word_conversion,
    "comment_sensitive_words": search.comment_sensitive_words,
    "sku_bought_together": trade_reports.sku_bought_together,
    "dwd_user_behavior": profiles.dwd_user_behavior,
    "user_profile_tags": profiles.user_profile_tags,
    "user_behavior_wide": profiles.user_behavior_wide,
    "order_lines_as_sold": trade_history.order_lines_as_sold,
    "search_smart_tokens": search.search_smart_tokens,
    "rolling_active_devices": traffic.rolling_active_devices,
    "shop_table_daily_changes": change_log.shop_table_daily_changes,
    "channel_order_attribution": trade_history.channel_order_attribution,
    "payment_reconciliation": trade_history.payment_reconciliation,
    "validated_changes": change_log.validated_changes,
}


#: The column that names the destination of each row.
ROUTES = {"dwd_traffic_split": "stream", "dwd_routed_facts": "sink_table", "validated_changes": "destination"}
#: The time (epoch ms) whose UTC date parts the output into folders.
DATED = {"dwd_user_behavior": "ts"}
#: The key of each fact table that is published as an upsert topic.
KEYS = {"dwd_order_detail": "id", "dwd_order_cancel": "id", "dwd_payment_success": "order_detail_id", "dwd_order_refund": "id",
        "dwd_refund_success": "id", "dwd_comment": "id"}


def main(argv: list[str] | None = None) -> None:
    from tidemart.session import build_session
    from tidemart.sources.sinks import replace_table, upsert_records, write_table

    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "upsert"])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--strict", action="store_true")
    parser.add_argument("--replace", action="store_true", help="publish the result as a new version of the whole table at the output")
    args = parser.parse_args(argv)
    if args.format == "upsert" and args.job not in KEYS:
        parser.error(f"{args.job} has no key; these have one: {', '.join(KEYS)}")
    if args.strict and args.job != "validated_changes":
        parser.error("--strict is for validated_changes")
    if args.replace and args.format != "parquet":
        parser.error("--replace is for Parquet tables")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.input, **({"strict": True} if args.strict else {}))
    route = ROUTES.get(args.job)
    if args.job in DATED:
        route = "event_date"
        result = result.withColumn(route, ms_date(F.col(DATED[args.job])))
    if args.replace:
        replace_table(result, args.output)
    elif args.format == "upsert":
        write_table(upsert_records(result, KEYS[args.job]), args.output, "json")
    else:
        write_table(result, args.output, args.format, route)


if __name__ == "__main__":
    main()
