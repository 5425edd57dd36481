"""Names of the jobs, each a function of (spark or Tables, folder).

``ANALYSES`` are read-only analyses, views and routines; ``MAINTENANCE``
jobs write new snapshot folders; ``STREAMS`` run Structured Streaming jobs
to completion over the data available.
"""

from __future__ import annotations

from reelmetrics.operators import (approx, catalog, customers, dashboard, estimates, forecast, insights, integrity, maintenance, people,
                                  recommend, rental_facts, rentals, revenue, rfm, routines, search, stock_times, stores, views)
from reelmetrics.streaming import jobs as streams

ANALYSES = {
    "film_price_tiers": catalog.film_price_tiers,
    "film_rating_profile": catalog.film_rating_profile,
    "most_rented_films": catalog.most_rented_films,
    "least_rented_films": catalog.least_rented_films,
    "category_revenue": catalog.category_revenue,
    "inventory_gap": catalog.inventory_gap,
    "store_category_depth": catalog.store_category_depth,
    "film_rank_in_category": catalog.film_rank_in_category,
    "top_films_by_revenue": catalog.top_films_by_revenue,
    "rating_revenue": catalog.rating_revenue,
    "sales_by_film_category": catalog.sales_by_film_category,
    "top_customers": customers.top_customers,
    "customers_never_rented": customers.customers_never_rented,
    "customers_by_country": customers.customers_by_country,
    "customer_status_mix": customers.customer_status_mix,
    "rental_frequency_bands": customers.rental_frequency_bands,
    "customer_rank_in_store": customers.customer_rank_in_store,
    "top_decile_customers": customers.top_decile_customers,
    "customer_spend_deciles": customers.customer_spend_deciles,
    "revenue_concentration": customers.revenue_concentration,
    "customer_favorite_category": customers.customer_favorite_category,
    "customer_360": customers.customer_360,
    "first_rental_cohorts": customers.first_rental_cohorts,
    "rentals_by_weekday": rentals.rentals_by_weekday,
    "rentals_by_hour": rentals.rentals_by_hour,
    "rental_duration_by_category": rentals.rental_duration_by_category,
    "late_return_rate": rentals.late_return_rate,
    "late_rate_by_category": rentals.late_rate_by_category,
    "open_rentals": rentals.open_rentals,
    "overdue_rentals_due": rentals.overdue_rentals_due,
    "payment_reconciliation": rentals.payment_reconciliation,
    "orphan_payments": rentals.orphan_payments,
    "third_party_payments": rentals.third_party_payments,
    "monthly_revenue": revenue.monthly_revenue,
    "cumulative_revenue": revenue.cumulative_revenue,
    "revenue_growth": revenue.revenue_growth,
    "monthly_revenue_share": revenue.monthly_revenue_share,
    "staff_rentals": stores.staff_rentals,
    "staff_revenue": stores.staff_revenue,
    "store_revenue": stores.store_revenue,
    "sales_by_store": stores.sales_by_store,
    "store_scorecard": stores.store_scorecard,
    "stock_vs_demand": stores.stock_vs_demand,
    "monthly_kpi_by_store": stores.monthly_kpi_by_store,
    "kpi_dashboard": dashboard.kpi_dashboard,
    "rfm_segments": rfm.rfm_segments,
    "rfm_segments_high_is_best": rfm.rfm_segments_high_is_best,
    "rfm_segment_summary": rfm.rfm_segment_summary,
    "spend_forecast": rfm.spend_forecast,
    "spend_forecast_all": rfm.spend_forecast_all,
    "rfm_quartile_summary": rfm.rfm_quartile_summary,
    "rfm_segment_ranges": rfm.rfm_segment_ranges,
    "film_list": views.film_list,
    "nicer_film_list": views.nicer_film_list,
    "actor_info": views.actor_info,
    "customer_list": views.customer_list,
    "staff_list": views.staff_list,
    "rewards_report": routines.rewards_report,
    "customer_balances": routines.customer_balances,
    "film_in_stock": routines.film_in_stock,
    "film_not_in_stock": routines.film_not_in_stock,
    "inventory_held_by_customer": routines.inventory_held_by_customer,
    "inventory_in_stock": routines.inventory_in_stock,
    "approx_distinct_renters_by_month": approx.approx_distinct_renters_by_month,
    "approx_days_kept_quantiles": approx.approx_days_kept_quantiles,
    "search_films": search.search_films,
    "revenue_by_country": insights.revenue_by_country,
    "actor_popularity": insights.actor_popularity,
    "inventory_turnover": insights.inventory_turnover,
    "lapsed_customers": insights.lapsed_customers,
    "cross_store_rentals": insights.cross_store_rentals,
    "category_trend": insights.category_trend,
    "repeat_film_rentals": insights.repeat_film_rentals,
    "replacement_cost_exposure": insights.replacement_cost_exposure,
    "film_payback": insights.film_payback,
    "staff_late_returns": insights.staff_late_returns,
    "store_demand_without_stock": stores.store_demand_without_stock,
    "film_stockouts": stock_times.film_stockouts,
    "return_time_curves": stock_times.return_time_curves,
    "forecast_store_rentals": forecast.forecast_store_rentals,
    "recommend_films": recommend.recommend_films,
    "predict_churn": estimates.predict_churn,
    "estimate_unstocked_demand": estimates.estimate_unstocked_demand,
    "customer_households": people.customer_households,
}

MAINTENANCE = {
    "ingest_snapshot": integrity.ingest_snapshot,
    "audit_constraints": integrity.audit_constraints,
    "film_text_sync": maintenance.film_text_sync,
    "merge_film_changes": maintenance.merge_film_changes,
    "cascade_film_rekeys": maintenance.cascade_film_rekeys,
    "apply_film_deletes": maintenance.apply_film_deletes,
    "purge_invalid_rentals": maintenance.purge_invalid_rentals,
    "upsert_renters": maintenance.merge_renter_batch,
    "renter_history": people.renter_history,
    "match_registrations": people.match_registrations,
    "rental_facts": rental_facts.rental_facts,
}

STREAMS = {
    "film_text_sync_stream": streams.film_text_sync_stream,
    "rental_stream_upsert": streams.rental_stream_upsert,
    "monthly_revenue_stream": streams.monthly_revenue_stream,
    "daily_rentals_by_store_stream": streams.daily_rentals_by_store_stream,
}

JOBS = {**ANALYSES, **MAINTENANCE, **STREAMS}
