"""Registry of the jobs available from the command line, keyed by name."""

from tillhouse.plans.baskets import affinity, network
from tillhouse.plans.catalog import (
    corrections,
    feeds,
    importing,
    search,
    search_log,
    upkeep,
)
from tillhouse.plans.customers import conversion, links, value
from tillhouse.plans.fulfilment import events, funds, journal, timeline, waiting
from tillhouse.plans.models import (
    categories,
    delivery,
    demand,
    payment,
    recommendations,
    segments,
)
from tillhouse.plans.orders import history, intake, lines, requests
from tillhouse.plans.sales import estimates, from_changes, periods, products, statistics
from tillhouse.plans.store import audits, changes, copying, refresh, rejections
from tillhouse.plans.users import access, anomalies, logins, privacy, registry
from tillhouse.streaming import dispatch as live_dispatch
from tillhouse.streaming import guessing as live_guessing
from tillhouse.streaming import intake as live_intake
from tillhouse.streaming import sales as live_sales
from tillhouse.streaming import visits as live_visits

_JOBS = (
    statistics.product_statistics,
    statistics.category_statistics,
    statistics.statistics_report,
    products.unsold_products,
    periods.daily_sales,
    periods.category_revenue_rollup,
    products.top_products_per_category,
    periods.category_rank_movement,
    products.product_revenue_classes,
    from_changes.product_statistics_as_of,
    from_changes.product_sales_incremental,
    estimates.category_buyers_approx,
    estimates.order_value_quantiles_approx,
    estimates.heavy_products_approx,
    feeds.catalog_validation,
    feeds.catalog_feed_replay,
    importing.catalog_import,
    importing.catalog_import_links,
    search.search_products,
    search.search_categories,
    feeds.catalog_feed_lines,
    search_log.search_request_hits,
    corrections.search_corrections,
    upkeep.category_link_cleanup,
    upkeep.near_duplicate_products,
    upkeep.price_outliers,
    requests.order_validation,
    intake.order_intake,
    history.order_history,
    history.customer_history_export,
    requests.order_request_items,
    lines.order_line_facts,
    lines.repeated_order_lines,
    requests.double_submitted_orders,
    waiting.orders_to_deliver,
    waiting.open_order_aging,
    events.order_event_audit,
    events.order_state,
    funds.escrow_settlement,
    journal.escrow_journal,
    timeline.order_status_history,
    timeline.fulfilment_lead_times,
    timeline.backlog_by_day,
    funds.order_funnel,
    funds.escrow_funds_by_stage,
    funds.courier_earnings,
    timeline.courier_peak_load,
    registry.user_import,
    registry.user_erasure,
    registry.user_request_replay,
    privacy.order_anonymization,
    access.orders_without_user,
    access.requests_after_erasure,
    access.caller_role_audit,
    anomalies.unusual_callers,
    logins.login_audit,
    logins.request_authorization,
    copying.database_snapshot,
    refresh.store_refresh,
    changes.store_changes,
    changes.export_changes,
    audits.store_integrity_audit,
    audits.order_total_audit,
    audits.escrow_reconciliation,
    audits.status_feed_reconciliation,
    rejections.rejection_summary,
    value.customer_value_scores,
    value.customer_cohort_retention,
    conversion.search_to_order,
    value.product_repurchase,
    links.linked_customers,
    affinity.products_bought_together,
    affinity.similar_orders_approx,
    network.product_centrality,
    affinity.frequent_product_sets,
    network.product_communities,
    recommendations.product_recommendations,
    categories.category_suggestion,
    payment.unpaid_order_model,
    delivery.delivery_time_model,
    demand.category_demand_forecast,
    segments.customer_segments,
    live_intake.order_event_stream,
    live_sales.product_statistics_stream,
    live_sales.category_statistics_stream,
    live_intake.order_intake_stream,
    live_intake.catalog_feed_stream,
    live_intake.user_registry_stream,
    live_dispatch.delivery_backlog_stream,
    live_sales.settlement_stream,
    live_dispatch.status_windows_stream,
    live_dispatch.overdue_pickups_stream,
    live_visits.customer_sessions_stream,
    live_visits.trending_searches_stream,
    live_guessing.password_guessing_stream,
)
JOBS = {job.__name__: job for job in _JOBS}

# Jobs that can also run as streaming queries over a directory of incoming files.
STREAMING_JOBS = {
    "order_event_stream": live_intake.ORDER_EVENTS,
    "order_intake_stream": live_intake.ORDER_INTAKE,
    "catalog_feed_stream": live_intake.CATALOG_FEEDS,
    "user_registry_stream": live_intake.USER_REGISTRY,
    "product_statistics_stream": live_sales.PRODUCT_STATISTICS,
    "category_statistics_stream": live_sales.CATEGORY_STATISTICS,
    "settlement_stream": live_sales.SETTLEMENT,
    "delivery_backlog_stream": live_dispatch.DELIVERY_BACKLOG,
    "overdue_pickups_stream": live_dispatch.OVERDUE_PICKUPS,
    "status_windows_stream": live_dispatch.STATUS_WINDOWS,
    "customer_sessions_stream": live_visits.CUSTOMER_SESSIONS,
    "trending_searches_stream": live_visits.TRENDING_SEARCHES,
    "password_guessing_stream": live_guessing.PASSWORD_GUESSING,
}
