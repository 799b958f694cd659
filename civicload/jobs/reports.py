"""Report and check jobs over complaints, places, the response feed and load history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicload.operators import check_primary_key, length_report
from civicload.plans import complaints as cp
from civicload.plans import demographics as dp
from civicload.plans import history as hp
from civicload.plans import reports as rp
from civicload.plans import responses as resp
from civicload.jobs import core
from civicload.sources.tables import Tables


def _current(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cp.current_rows(t.complaint_rows, t.landed_files, *fields)


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return dp.flatten_profiles(Tables(spark, data_dir).zip_profiles)


# Complaint volume reports over the current delivery of each complaint.

def complaint_counts_by_state_product(spark, data_dir):
    """Complaints per normalised state and product."""
    return rp.complaint_counts_by_state_product(_current(spark, data_dir))


def complaints_per_capita_by_state(spark, data_dir):
    """Complaints per 100,000 residents of each state present in both sources."""
    return rp.complaints_per_capita_by_state(_current(spark, data_dir), core.dedup_demographics(spark, data_dir))


def top_companies_by_state(spark, data_dir):
    """The ten companies with most complaints per state, ties included."""
    return rp.top_companies_by_state(_current(spark, data_dir)).withColumn("rank", F.col("rank").cast("int"))


def monthly_complaints_by_product(spark, data_dir):
    """Complaints per month received and product."""
    return rp.monthly_complaints_by_product(_current(spark, data_dir))


def company_timely_response_rate(spark, data_dir):
    """Share of each company's answered complaints that were timely."""
    return rp.company_timely_response_rate(_current(spark, data_dir, "timely_response"))


def response_lag_by_product(spark, data_dir):
    """Days from receipt to sending to the company, per product."""
    return rp.response_lag_by_product(_current(spark, data_dir, "date_sent_to_company"))


def complaints_by_zip3_with_population(spark, data_dir):
    """Complaints per three-digit zip prefix beside the places and population under it."""
    return rp.complaints_by_zip3_with_population(_current(spark, data_dir, "zip_code"), core.dedup_demographics(spark, data_dir))


def channel_mix_by_year(spark, data_dir):
    """Complaints per year and channel, with the channel's share of the year."""
    return rp.channel_mix_by_year(_current(spark, data_dir))


def complaints_by_tag(spark, data_dir):
    """Complaints per consumer tag."""
    return rp.complaints_by_tag(_current(spark, data_dir, "tags"))


def enrich_complaints_with_place(spark, data_dir):
    """Each current complaint with the place of its five-digit zip code."""
    return rp.enrich_complaints_with_place(_current(spark, data_dir, "zip_code"), core.dedup_demographics(spark, data_dir))


def company_response_outcomes(spark, data_dir):
    """Count and share of each response outcome per company."""
    return rp.company_response_outcomes(_current(spark, data_dir, "company_response_to_consumer"))


def narrative_term_counts_by_product(spark, data_dir):
    """The twenty words found in the most narratives of each product."""
    return rp.narrative_term_counts_by_product(_current(spark, data_dir, "consumer_complaint_narrative")).withColumn("rank", F.col("rank").cast("int"))


def yearly_complaint_growth_by_company(spark, data_dir):
    """Complaints per company and year beside the year before."""
    return rp.yearly_complaint_growth_by_company(_current(spark, data_dir)).withColumn("year", F.col("year").cast("int"))


def monthly_complaints_by_company(spark, data_dir):
    """Complaints per company and month received beside the month before."""
    return rp.monthly_complaints_by_company(_current(spark, data_dir))


def rolling_28d_complaints_by_company(spark, data_dir):
    """Trailing 28-day complaint count per company and day."""
    return rp.rolling_28d_complaints_by_company(_current(spark, data_dir))


def complaint_spikes_by_company(spark, data_dir):
    """Days on which a company got unusually many complaints."""
    return rp.complaint_spikes_by_company(_current(spark, data_dir))


def daily_open_complaints_by_company(spark, data_dir):
    """Complaints opened, closed and still open per company and day, current ones before stored ones."""
    t = Tables(spark, data_dir)
    columns = [F.col("id").cast("bigint").alias("id"), "company", "date_received"]
    current = core.current_complaints(spark, data_dir).select(*columns)
    older = t.stored_complaints.select(*columns).join(current.select("id"), "id", "left_anti")
    return rp.daily_open_complaints_by_company(current.union(older), t.company_responses)


def complaint_rate_by_place_age(spark, data_dir):
    """Complaint rate per product by the median age of the place."""
    return rp.complaint_rate_by_place_age(_current(spark, data_dir, "zip_code"), core.ingest_demographics(spark, data_dir))


def complaint_density_by_place(spark, data_dir, radius_km: float = 50.0):
    """Complaints and residents near each zip code."""
    return rp.complaint_density_by_place(_current(spark, data_dir, "zip_code"), core.dedup_demographics(spark, data_dir), radius_km)


# Reports on the merge and its inputs.

def merge_fanout_by_state(spark, data_dir):
    """Predicted merge rows per place state."""
    return rp.merge_fanout_by_state(core.dedup_demographics(spark, data_dir), core.dedup_complaints(spark, data_dir))


def states_without_complaints(spark, data_dir):
    """Place states that no deduplicated complaint names."""
    return rp.states_without_complaints(core.dedup_demographics(spark, data_dir), core.dedup_complaints(spark, data_dir))


def states_without_places(spark, data_dir):
    """Complaint states that match no place."""
    return rp.states_without_places(core.dedup_demographics(spark, data_dir), core.dedup_complaints(spark, data_dir))


def dedup_collapse_report(spark, data_dir):
    """Per complaint dedup group: survivor id, rows and distinct ids."""
    return rp.dedup_collapse_report(core.clean_complaints(spark, data_dir))


def places_with_default_coordinates(spark, data_dir):
    """Deduplicated places whose coordinates were filled with zero."""
    return dp.places_with_default_coordinates(core.dedup_demographics(spark, data_dir))


def validate_merged_table(spark, data_dir):
    """Rows, missing and distinct values of each column of the state merge."""
    return rp.validate_merged_table(core.dedup_demographics(spark, data_dir), core.dedup_complaints(spark, data_dir))


def fill_missing_states(spark, data_dir):
    """State of each current complaint, taken from its zip code where it names none."""
    return rp.fill_missing_states(_current(spark, data_dir, "zip_code"), Tables(spark, data_dir).zip_profiles)


# Demographic reports.

def age_profile_by_state(spark, data_dir):
    """Population per state and five-year age band."""
    return rp.age_profile_by_state(_flat(spark, data_dir))


def county_population_growth(spark, data_dir):
    """Population change per county from 2010 to 2019."""
    return rp.county_population_growth(_flat(spark, data_dir))


def median_age_by_state(spark, data_dir):
    """Population-weighted median age per state."""
    return rp.median_age_by_state(core.ingest_demographics(spark, data_dir))


def zip_profile_duplicates(spark, data_dir):
    """Records sharing a place key, and how many differ."""
    return dp.zip_profile_duplicates(_flat(spark, data_dir))


def preview_profiles(spark, data_dir):
    """The first five flattened records in file order."""
    return dp.preview_profiles(Tables(spark, data_dir).zip_profiles)


# Checks run before or during loads.

def fill_missing_issue(spark, data_dir):
    """Typed rows with a missing issue set to 'Unknown'."""
    return cp.fill_missing_issue(core.ingest_complaints(spark, data_dir))


def check_complaint_keys(spark, data_dir):
    """Ids repeated in the typed batch or already stored."""
    batch = core.ingest_complaints(spark, data_dir)
    stored = Tables(spark, data_dir).stored_complaints
    out = check_primary_key(batch, "id", existing=stored)
    return out.filter(F.col("problem") != "null").select(
        F.col("id").cast("bigint"), "problem", F.col("batch_rows").cast("bigint")
    )


def check_profile_roots(spark, data_dir):
    """Landed demographics files whose JSON root is not an array."""
    return dp.refused_profile_files(Tables(spark, data_dir).landed_files)


def check_archive_members(spark, data_dir):
    """Landed complaint archives without exactly one CSV member."""
    return hp.bad_archives(Tables(spark, data_dir).landed_files)


def check_text_lengths(spark, data_dir):
    """Typed text measured against the cleaned table's limits."""
    return length_report(core.ingest_complaints(spark, data_dir), cp.CLEAN_LENGTH_LIMITS)


def reject_reason_counts(spark, data_dir):
    """Rejected complaint rows by reason."""
    return cp.reject_reason_counts(Tables(spark, data_dir).complaint_rows)


def column_missing_profile(spark, data_dir):
    """How often each raw complaint field is missing."""
    return cp.column_missing_profile(Tables(spark, data_dir).complaint_rows)


def late_arriving_complaints(spark, data_dir):
    """Rows that landed more than 30 days after their date received."""
    return cp.late_arriving_complaints(core.ingest_complaints(spark, data_dir), Tables(spark, data_dir).landed_files)


def redelivered_complaints(spark, data_dir):
    """Complaints delivered in several files, and whether the response changed."""
    t = Tables(spark, data_dir)
    return cp.redelivered_complaints(t.complaint_rows, t.landed_files)


def company_name_variants(spark, data_dir):
    """Companies written several ways that differ only in case or white space."""
    return rp.company_name_variants(core.ingest_complaints(spark, data_dir))


# The response feed.

def dedup_response_events(spark, data_dir):
    """The response feed without re-sent copies."""
    return resp.dedup_response_events(Tables(spark, data_dir).company_responses)


def latest_response_per_complaint(spark, data_dir):
    """The latest company answer to each complaint."""
    return resp.latest_response_per_complaint(Tables(spark, data_dir).company_responses)


def overdue_complaints(spark, data_dir):
    """Complaints still pending more than 15 days after the first response."""
    return resp.overdue_complaints(Tables(spark, data_dir).company_responses)


def time_to_final_answer(spark, data_dir):
    """How long complaints of each product wait for a final answer, open ones taken into account."""
    t = Tables(spark, data_dir)
    return resp.time_to_final_answer(t.company_responses, core.current_complaints(spark, data_dir), t.stored_complaints)


def orphan_responses(spark, data_dir):
    """Response events naming an unknown complaint id."""
    t = Tables(spark, data_dir)
    return resp.orphan_responses(t.company_responses, t.stored_complaints, core.current_complaints(spark, data_dir))


# Load history.

def relanded_archives(spark, data_dir):
    """Files whose path had already landed."""
    return hp.relanded_archives(Tables(spark, data_dir).landed_files)


def load_status_by_file(spark, data_dir):
    """Loader history per landed file."""
    t = Tables(spark, data_dir)
    return hp.load_status_by_file(t.landed_files, t.load_runs)


def file_load_latency(spark, data_dir):
    """Time from landing to first successful load."""
    t = Tables(spark, data_dir)
    return hp.file_load_latency(t.landed_files, t.load_runs)


def stalled_load_runs(spark, data_dir):
    """Runs left 'running' after a stop."""
    t = Tables(spark, data_dir)
    return hp.stalled_load_runs(t.landed_files, t.load_runs)


def reconcile_archive_loads(spark, data_dir):
    """Whether lines, refused rows and load history of each landed archive add up."""
    t = Tables(spark, data_dir)
    return hp.reconcile_archive_loads(t.landed_files, t.complaint_rows, t.load_runs)


# Estimates and samples.

def approx_distinct_companies_by_state(spark, data_dir):
    """Estimated distinct company spellings per state."""
    from civicload.plans.estimates import approx_distinct_companies_by_state as f
    return f(_current(spark, data_dir))


def approx_distinct_complaints_by_month(spark, data_dir):
    """Estimated distinct complaint ids per month from the raw rows."""
    from civicload.plans.estimates import approx_distinct_complaints_by_month as f
    return f(core.ingest_complaints(spark, data_dir))


def approx_lag_quantiles_by_product(spark, data_dir):
    """Approximate median and tail of the days-to-company lag per product."""
    from civicload.plans.estimates import approx_lag_quantiles_by_product as f
    return f(_current(spark, data_dir, "date_sent_to_company"))


def approx_top_companies(spark, data_dir):
    """The twenty companies with most complaints."""
    from civicload.plans.estimates import top_companies
    return top_companies(_current(spark, data_dir), 20)


def sample_complaints_by_state(spark, data_dir, fraction: float = 0.01, seed: int = 42):
    """A repeatable 1% sample of current complaints with a state."""
    from civicload.plans.estimates import sample_by_state
    from civicload.plans.complaints import COMPLAINT_COLUMNS
    return sample_by_state(_current(spark, data_dir), fraction, seed).select(*COMPLAINT_COLUMNS)


def forecast_monthly_complaints(spark, data_dir, first_month=None):
    """Each product's complaints in the three months from ``first_month`` on, estimated from those before."""
    from civicload.plans.estimates import forecast_monthly_complaints as f
    return f(monthly_complaints_by_product(spark, data_dir), first_month)


# Entity resolution and learned estimates.

def _held_out(key: str):
    # Every tenth key is held out for evaluation; the rest trains.
    return F.pmod(F.col(key), F.lit(10)) == 0


def cluster_company_names(spark, data_dir):
    """Company spellings grouped by folding and shared complaint ids, transitively."""
    from civicload.plans.entities import cluster_company_names as f
    return f(core.ingest_complaints(spark, data_dir))


def resolve_place_entities(spark, data_dir):
    """Demographic records of one place merged despite differing coordinates or counts."""
    from civicload.plans.entities import resolve_place_entities as f
    return f(_flat(spark, data_dir))


def classify_complaint_product(spark, data_dir):
    """Product predicted from the narrative for held-out complaints."""
    from civicload.plans.models import classify_product
    return classify_product(_current(spark, data_dir, "consumer_complaint_narrative"), _held_out("id"))


def narrative_topics(spark, data_dir):
    """The recurring topics of complaint narratives, and the one each narrative is mostly about."""
    from civicload.plans.models import narrative_topics as f
    return f(_current(spark, data_dir, "consumer_complaint_narrative"))


def predict_timely_response(spark, data_dir):
    """Probability of a timely response for held-out complaints."""
    from civicload.plans.models import predict_timely
    return predict_timely(_current(spark, data_dir, "timely_response"), _held_out("id"))


def impute_population_2019(spark, data_dir):
    """2019 population estimated for records missing it or held out."""
    from civicload.plans.models import impute_population_2019 as f
    return f(dp.flatten_profiles(Tables(spark, data_dir).zip_profiles, keep_position=True), _held_out("record_no"))
