"""Jobs bound to a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the tables (``<name>.parquet``) and
returns the job's result as a lazy DataFrame. The plans themselves live in ``kestrel.plans``
and take DataFrames, so the same plans run over tables from any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans import billing, call_graph, campaigns, embeddings, events, orders, subscribers
from kestrel.plans import bill_lines, erasure, late_payments, models, network, offers, quality, research, roaming
from kestrel.plans import tickets, usage_ingest, value_forecast
from kestrel.plans import usage_reports as ur
from kestrel.session import checkpoint_root, work_dir
from kestrel.sources.tables import SERVICE_TABLES, Tables


def _clean(t: Tables) -> DataFrame:
    return usage_ingest.clean_usage(t.usage_records)


# Orders and line items

def segment_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Orders, distinct customers and revenue in cents per market segment."""
    t = Tables(spark, base)
    return orders.segment_revenue(t.orders, t.customer)


def order_priority_cube(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue by segment and priority with all subtotals."""
    t = Tables(spark, base)
    return orders.order_priority_cube(t.orders, t.customer)


def top_parts_per_supplier(spark: SparkSession, base: str) -> DataFrame:
    """Each supplier's three best-selling parts by discounted revenue."""
    return orders.top_parts_per_supplier(Tables(spark, base).lineitem)


def lineitem_price_trend(spark: SparkSession, base: str) -> DataFrame:
    """Correlation and least-squares line of price on quantity per return flag."""
    return orders.lineitem_price_trend(Tables(spark, base).lineitem)


def part_pair_association(spark: SparkSession, base: str) -> DataFrame:
    """Market-basket rules between parts: support, confidence, lift."""
    return orders.part_pair_association(Tables(spark, base).lineitem)


# Usage ingest and usage reports

def usage_ingest_clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean usage: first delivery per record, validated, kind normalized."""
    return _clean(Tables(spark, base))


def usage_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected usage records per reason and event month, with redeliveries."""
    return usage_ingest.usage_reject_summary(Tables(spark, base).usage_records)


def cell_hourly_load(spark: SparkSession, base: str) -> DataFrame:
    """Records, subscribers, data volume and voice time per cell and hour."""
    t = Tables(spark, base)
    return ur.cell_hourly_load(_clean(t), t.cells)


def top_data_users_monthly(spark: SparkSession, base: str) -> DataFrame:
    """The ten heaviest data users per month, ties included."""
    return ur.top_data_users_monthly(_clean(Tables(spark, base)))


def data_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Data sessions per subscriber split by 30 minutes of inactivity."""
    return ur.data_sessions(_clean(Tables(spark, base)))


def daily_usage_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Subscriber-days far above their previous four weeks of data volume."""
    return ur.daily_usage_anomalies(_clean(Tables(spark, base)))


def kind_daily_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Daily records per usage kind over 2025 with a 7-day mean."""
    return ur.kind_daily_moving_average(spark, _clean(Tables(spark, base)))


def roaming_share_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Share of records and charges spent roaming per home region and month."""
    t = Tables(spark, base)
    return ur.roaming_share_monthly(_clean(t), t.subscribers)


def usage_lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    """How late records land per event day: counts and percentiles."""
    return ur.usage_lateness_profile(_clean(Tables(spark, base)))


def voice_duration_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate call-duration median, p90 and p99 per month."""
    return ur.voice_duration_quantiles_approx(_clean(Tables(spark, base)))


def daily_active_subscribers_approx(spark: SparkSession, base: str) -> DataFrame:
    """Records and approximate distinct subscribers per day and kind."""
    return ur.daily_active_subscribers_approx(_clean(Tables(spark, base)))


def cell_silent_days(spark: SparkSession, base: str) -> DataFrame:
    """Active and silent days of every cell in 2025 and its longest silent run."""
    t = Tables(spark, base)
    return ur.cell_silent_days(_clean(t), t.cells)


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Monthly usage retention of 2025 signup cohorts."""
    t = Tables(spark, base)
    return ur.cohort_retention(_clean(t), t.subscribers)


def subscriber_activity_status(spark: SparkSession, base: str) -> DataFrame:
    """Year-end status of every subscriber with its last usage."""
    t = Tables(spark, base)
    return ur.subscriber_activity_status(_clean(t), t.subscribers)


# Billing

def invoice_validate_load(spark: SparkSession, base: str) -> DataFrame:
    """Valid invoices with normalized codes and amounts in cents."""
    return billing.invoice_validate_load(Tables(spark, base).invoices)


def invoice_aging(spark: SparkSession, base: str) -> DataFrame:
    """Outstanding receivables in past-due buckets by status."""
    return billing.invoice_aging(Tables(spark, base).invoices)


def monthly_revenue_by_tariff(spark: SparkSession, base: str) -> DataFrame:
    """Billed and collected revenue per month and tariff."""
    t = Tables(spark, base)
    return billing.monthly_revenue_by_tariff(t.invoices, t.subscribers)


def payment_timeliness_monthly(spark: SparkSession, base: str) -> DataFrame:
    """On-time, late and unpaid bills by month of issue."""
    return billing.payment_timeliness_monthly(Tables(spark, base).invoices)


def revenue_concentration_deciles(spark: SparkSession, base: str) -> DataFrame:
    """2025 revenue and cumulative share per subscriber decile."""
    return billing.revenue_concentration_deciles(Tables(spark, base).invoices)


def revenue_cube_region_tariff(spark: SparkSession, base: str) -> DataFrame:
    """2025 revenue and ARPU by region and tariff with subtotals."""
    t = Tables(spark, base)
    return billing.revenue_cube_region_tariff(t.invoices, t.subscribers)


def rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and monetary scores per paying subscriber."""
    return billing.rfm_segments(Tables(spark, base).invoices)


def invoice_usage_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """2025 bills against tariff fee plus rated usage, mismatches flagged."""
    t = Tables(spark, base)
    return billing.invoice_usage_reconciliation(t.invoices, t.subscribers, t.tariffs, _clean(t))


def usage_bill_regression(spark: SparkSession, base: str) -> DataFrame:
    """OLS of bill amounts on voice minutes, data volume and SMS count."""
    t = Tables(spark, base)
    return billing.usage_bill_regression(spark, t.invoices, _clean(t))


# Subscribers

def subscriber_changes_merge(spark: SparkSession, base: str) -> DataFrame:
    """The current subscriber table after the change feed."""
    t = Tables(spark, base)
    return subscribers.subscriber_changes_merge(t.subscribers, t.subscriber_changes)


def subscriber_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Versioned history of tariff, region and e-mail per subscriber."""
    t = Tables(spark, base)
    return subscribers.subscriber_history_scd2(t.subscribers, t.subscriber_changes)


def tariff_migration_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers moving between tariffs during the change feed."""
    t = Tables(spark, base)
    return subscribers.tariff_migration_matrix(t.subscribers, t.subscriber_changes)


def churn_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """One model-ready feature row per subscriber with the churn label."""
    t = Tables(spark, base)
    return subscribers.churn_feature_table(t.subscribers, _clean(t), t.invoices, t.support_tickets)


def monthly_churn_rate(spark: SparkSession, base: str) -> DataFrame:
    """Monthly churn rate per tariff in 2025."""
    return subscribers.monthly_churn_rate(Tables(spark, base).subscribers)


def tenure_survival_curve(spark: SparkSession, base: str) -> DataFrame:
    """Kaplan-Meier survival curve of subscriber tenure."""
    return subscribers.tenure_survival_curve(Tables(spark, base).subscribers)


def tariff_churn_chi_square(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test of independence of churn and tariff."""
    return subscribers.tariff_churn_chi_square(Tables(spark, base).subscribers)


def stratified_subscriber_sample(spark: SparkSession, base: str) -> DataFrame:
    """A 1% random sample of subscribers per region and tariff stratum."""
    return subscribers.stratified_subscriber_sample(Tables(spark, base).subscribers)


# Campaigns

def campaign_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Sent, opened, converted and revenue per campaign and variant."""
    return campaigns.campaign_funnel(Tables(spark, base).campaign_contacts)


def campaign_ab_results(spark: SparkSession, base: str) -> DataFrame:
    """Conversion per variant and its significance against control."""
    return campaigns.campaign_ab_results(Tables(spark, base).campaign_contacts)


# Support tickets

def ticket_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Tickets with canonical category, cleaned text and resolution time."""
    return tickets.ticket_normalize(Tables(spark, base).support_tickets)


def ticket_sla_summary(spark: SparkSession, base: str) -> DataFrame:
    """Volumes, resolution percentiles, SLA breaches and CSAT per category."""
    return tickets.ticket_sla_summary(Tables(spark, base).support_tickets)


def ticket_term_frequency(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most common words per ticket category."""
    return tickets.ticket_term_frequency(Tables(spark, base).support_tickets)


def ticket_pii_mask(spark: SparkSession, base: str) -> DataFrame:
    """Ticket text with e-mail addresses and phone numbers masked."""
    return tickets.ticket_pii_mask(Tables(spark, base).support_tickets)


def ticket_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of tickets with nearly the same text."""
    return tickets.ticket_near_duplicates(Tables(spark, base).support_tickets)


# Product events

def event_daily_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Daily event counts and values per type with a 7-day mean."""
    return events.event_daily_moving_average(Tables(spark, base).events)


def event_user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """User sessions split after 30 minutes of inactivity."""
    return events.event_user_sessions(Tables(spark, base).events)


def event_conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Ordered signup-view-click-purchase funnel, by step."""
    return events.event_conversion_funnel(Tables(spark, base).events)


def event_props_parse(spark: SparkSession, base: str) -> DataFrame:
    """Events with the integer property k parsed from JSON."""
    return events.event_props_parse(Tables(spark, base).events)


# Embeddings

def embedding_nearest_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Exact five nearest neighbours of every vector (cosine)."""
    return embeddings.embedding_nearest_neighbors(Tables(spark, base).embeddings)


def approx_similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Approximate nearest neighbours through an inverted-file index."""
    return embeddings.approx_similar_vectors(Tables(spark, base).embeddings)


def embedding_knn_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Leave-one-out 5-NN label accuracy per label."""
    return embeddings.embedding_knn_accuracy(Tables(spark, base).embeddings)


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """k-means clusters of the embeddings and their label mix."""
    return embeddings.embedding_clusters(Tables(spark, base).embeddings)


# Call graph

def call_graph_degree(spark: SparkSession, base: str) -> DataFrame:
    """Distinct callees, callers and mutual contacts per subscriber."""
    return call_graph.call_graph_degree(_clean(Tables(spark, base)))


def call_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected communities of the on-net call graph."""
    return call_graph.call_graph_components(_clean(Tables(spark, base)))


def call_graph_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """Weighted PageRank of subscribers in the call graph."""
    return call_graph.call_graph_pagerank(_clean(Tables(spark, base)))


# Models

def churn_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold churn probability for every subscriber."""
    return models.run_churn_model(churn_feature_table(spark, base), work_dir(spark, "churn-model"))


def ticket_category_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold predicted category for every ticket."""
    return models.run_ticket_classifier(Tables(spark, base).support_tickets, work_dir(spark, "ticket-model"))


def subscriber_usage_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Behavioural usage segments of subscribers (k-means)."""
    t = Tables(spark, base)
    return models.subscriber_usage_clusters(_clean(t), t.subscribers)


def daily_traffic_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Daily data volume per region forecast for 28 days."""
    t = Tables(spark, base)
    return models.daily_traffic_forecast(_clean(t), t.cells)


# Data quality and serving

def _service_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    t = Tables(spark, base)
    return {name: t[name] for name in SERVICE_TABLES}


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row count, nulls and distinct values of every service-table column."""
    return quality.table_profile(_service_tables(spark, base))


def key_integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate keys and orphan references across the service tables."""
    return quality.key_integrity_audit(_service_tables(spark, base))


def subscriber_360(spark: SparkSession, base: str) -> DataFrame:
    """One current profile row per subscriber for serving."""
    t = Tables(spark, base)
    return subscribers.subscriber_360(
        t.subscribers, t.subscriber_changes, _clean(t), t.invoices, t.support_tickets
    )


def arpu_by_tenure_band(spark: SparkSession, base: str) -> DataFrame:
    """2025 revenue and ARPU per tenure band and tariff."""
    t = Tables(spark, base)
    return billing.arpu_by_tenure_band(t.invoices, t.subscribers)


# Network planning, partners and privacy. Jobs that write do so in a new folder under the checkpoint folder.

def cell_neighbour_load_balance(spark: SparkSession, base: str) -> DataFrame:
    """Load of every cell against that of the cells within 2 km."""
    return network.cell_neighbour_load_balance(Tables(spark, base).network_cells)


def cloned_sim_suspects(spark: SparkSession, base: str) -> DataFrame:
    """Usage in two places too far apart to travel between."""
    t = Tables(spark, base)
    return network.cloned_sim_suspects(_clean(t), t.cells)


def roaming_partner_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Cost, retail charges and margin of payable roaming claims per partner and month."""
    t = Tables(spark, base)
    return roaming.settle_roaming(t.roaming_claims, t.roaming_partners, _clean(t), work_dir(spark, "roaming"))


def subscriber_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Rows removed from each service table when deleted subscribers are erased."""
    t = Tables(spark, base)
    return erasure.erase_subscribers({name: t[name] for name in erasure.ERASED_FROM}, work_dir(spark, "erasure"))


def subscriber_value_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Billed and forecast revenue of every subscriber for the second half of 2025."""
    t = Tables(spark, base)
    return value_forecast.run_value_forecast(t.subscribers, t.invoices, work_dir(spark, "value-forecast"))


# Billing of usage, offers, commuting and research

def bill_usage_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every usage charge with the bill that it belongs on."""
    t = Tables(spark, base)
    return bill_lines.write_bill_lines(_clean(t), t.invoices, work_dir(spark, "bill-lines"))


def campaign_bill_effect(spark: SparkSession, base: str) -> DataFrame:
    """Effect of every campaign variant on the monthly bill against control."""
    t = Tables(spark, base)
    return campaigns.campaign_bill_effect(t.campaign_contacts, t.invoices)


def commuter_flows(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers who live in one region and work in another or the same."""
    t = Tables(spark, base)
    return network.run_commuter_flows(_clean(t), t.cells, work_dir(spark, "home-and-work"))


def tariff_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Cheapest tariff that covers each active subscriber's busiest month."""
    t = Tables(spark, base)
    return offers.tariff_recommendations(t.subscribers, t.tariffs, _clean(t))


def research_data_release(spark: SparkSession, base: str) -> DataFrame:
    """Subscriber data in which at least ten people share every published combination."""
    t = Tables(spark, base)
    checkpoint_root(spark)
    return research.publish_research_data(t.subscribers, _clean(t), work_dir(spark, "research"))


def late_payment_risk(spark: SparkSession, base: str) -> DataFrame:
    """Risk that a bill is paid late or never, forecast when it is issued."""
    return late_payments.run_late_payment_risk(Tables(spark, base).invoices, work_dir(spark, "late-payments"))
