"""Reports over the complaints and the places.

Inputs are the DataFrames of the pipelines: ``current`` is the output of
``complaints.current_rows`` (one row per id, typed columns plus raw fields as
``raw_<name>``), ``places`` the deduplicated demographics and ``flat`` the
47-column demographics. Every report aggregates with partial (map-side)
aggregation first; windows only run over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicload.functions import fold_spelling, is_blank_or_token, norm_state, parse_date, to_text, trim_space
from civicload.plans.demographics import AGE_BANDS, FLAT_COLUMN_NAMES


def _ids(name: str = "complaints") -> Column:
    # Current rows hold one row per id, so a row count is an id count.
    return F.count(F.lit(1)).alias(name)


def complaint_counts_by_state_product(current: DataFrame) -> DataFrame:
    """Complaint ids per normalised state and exact product."""
    return (
        current.filter(F.col("state").isNotNull() & F.col("product").isNotNull())
        .groupBy(norm_state("state").alias("state"), "product")
        .agg(_ids())
    )


def state_complaint_counts(current: DataFrame) -> DataFrame:
    """Complaint ids per normalised state (NULL state skipped)."""
    return current.filter(F.col("state").isNotNull()).groupBy(norm_state("state").alias("state")).agg(_ids())


def complaints_per_capita_by_state(current: DataFrame, places: DataFrame) -> DataFrame:
    """Complaints per 100,000 residents of states present in both sources."""
    pop = (
        places.filter(F.col("state").isNotNull())
        .groupBy(norm_state("state").alias("state"))
        .agg(F.sum("population_2019").cast("bigint").alias("population_2019"))
        .filter(F.col("population_2019") > 0)
    )
    return (
        state_complaint_counts(current)
        .join(pop, "state")
        .select(
            "state", "complaints", "population_2019",
            (F.col("complaints") * F.lit(100000.0) / F.col("population_2019")).alias("per_100k"),
        )
    )


def top_companies_by_state(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with most complaints per state, ties at the boundary included."""
    counts = (
        current.filter(F.col("state").isNotNull() & F.col("company").isNotNull())
        .groupBy(norm_state("state").alias("state"), "company")
        .agg(_ids())
    )
    w = Window.partitionBy("state").orderBy(F.col("complaints").desc())
    return counts.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def monthly_complaints_by_product(current: DataFrame) -> DataFrame:
    """Complaint ids per calendar month received and product."""
    return (
        current.filter(F.col("date_received").isNotNull() & F.col("product").isNotNull())
        .groupBy(F.trunc("date_received", "month").alias("month"), "product")
        .agg(_ids())
    )


def company_timely_response_rate(current: DataFrame) -> DataFrame:
    """Share of each company's answered complaints (Yes/No) that were timely."""
    answered = current.filter(F.col("company").isNotNull() & F.col("raw_timely_response").isin("Yes", "No"))
    return (
        answered.groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("answered"),
            F.count(F.when(F.col("raw_timely_response") == "Yes", 1)).alias("timely"),
        )
        .withColumn("timely_rate", F.col("timely") / F.col("answered"))
    )


def with_lag_days(current: DataFrame) -> DataFrame:
    """Rows with both dates, plus ``lag`` = days from receipt to sending (negative kept)."""
    sent = parse_date("raw_date_sent_to_company")
    return current.withColumn("lag", F.datediff(sent, F.col("date_received"))).filter(F.col("lag").isNotNull())


def response_lag_by_product(current: DataFrame) -> DataFrame:
    """Count, mean, exact median and maximum of the days-to-company lag per product.

    The exact median keeps a value-to-frequency map per group, bounded by the
    number of distinct lags (days), not by the number of complaints.
    """
    return (
        with_lag_days(current)
        .filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            _ids(),
            F.avg("lag").alias("mean_lag_days"),
            F.median("lag").cast("double").alias("median_lag_days"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def complaints_by_zip3_with_population(current: DataFrame, places: DataFrame) -> DataFrame:
    """Complaints per three-digit zip prefix beside the places and population under it."""
    z = F.col("raw_zip_code")
    zip3 = F.when((F.char_length(z) == 5) & z.rlike(r"^[0-9]{3}"), F.substring(z, 1, 3))
    complaints = current.select(zip3.alias("zip3")).filter("zip3 IS NOT NULL").groupBy("zip3").agg(_ids())
    place_zip3 = F.substring(F.lpad(F.col("zipcode").cast("string"), 5, "0"), 1, 3)
    pops = (
        places.filter(F.col("zipcode").isNotNull())
        .groupBy(place_zip3.alias("zip3"))
        .agg(F.count(F.lit(1)).alias("places"), F.sum("population_2019").cast("bigint").alias("population_2019"))
    )
    return complaints.join(pops, "zip3", "left").select(
        "zip3", "complaints", F.coalesce("places", F.lit(0)).cast("bigint").alias("places"), "population_2019"
    )


def _unpivot_sums(wide: DataFrame, keys: list[str], names: list[str], label: str, value: str) -> DataFrame:
    return wide.unpivot(keys, names, label, value)


def age_profile_by_state(flat: DataFrame) -> DataFrame:
    """Population per state and five-year age band (2019), distinct records only."""
    rows = flat.select(*FLAT_COLUMN_NAMES).distinct().filter(F.col("state").isNotNull())
    wide = rows.groupBy("state").agg(
        *[F.sum(f"population_{b}_2019").cast("bigint").alias(b) for b in AGE_BANDS]
    )
    return _unpivot_sums(wide, ["state"], AGE_BANDS, "band", "population")


def county_population_growth(flat: DataFrame) -> DataFrame:
    """2010-to-2019 population change per county over distinct records with both counts."""
    rows = (
        flat.select(*FLAT_COLUMN_NAMES).distinct()
        .filter(
            F.col("state").isNotNull() & F.col("county").isNotNull()
            & F.col("population_2010_census").isNotNull() & F.col("population_2019").isNotNull()
        )
    )
    agg = rows.groupBy("state", "county").agg(
        F.sum("population_2010_census").cast("bigint").alias("pop_2010"),
        F.sum("population_2019").cast("bigint").alias("pop_2019"),
    )
    growth = F.when(F.col("pop_2010") != 0, (F.col("pop_2019") - F.col("pop_2010")) / F.col("pop_2010"))
    return agg.withColumn("growth", growth)


def median_age_by_state(flat: DataFrame) -> DataFrame:
    """Places, 2019 population and population-weighted median age per state."""
    rows = flat.select(*FLAT_COLUMN_NAMES).distinct().filter(F.col("state").isNotNull())
    ok = F.col("median_age_total_2019").isNotNull() & (F.col("population_2019") > 0)
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("places"),
        F.sum("population_2019").cast("bigint").alias("population_2019"),
        (
            F.sum(F.when(ok, F.col("median_age_total_2019") * F.col("population_2019")))
            / F.sum(F.when(ok, F.col("population_2019")))
        ).alias("weighted_median_age"),
    )


def merge_fanout_by_state(places: DataFrame, complaints: DataFrame) -> DataFrame:
    """Rows the state merge will produce per place state: places x max(1, complaints)."""
    p = places.groupBy("state").agg(F.count(F.lit(1)).alias("places"))
    c = complaints.groupBy("state").agg(F.count(F.lit(1)).alias("complaints"))
    out = p.join(c, p["state"].eqNullSafe(c["state"]), "left").select(
        p["state"], "places", F.coalesce(c["complaints"], F.lit(0)).alias("complaints")
    )
    return out.withColumn("merged_rows", F.col("places") * F.greatest(F.lit(1), F.col("complaints")))


def states_without_complaints(places: DataFrame, complaints: DataFrame) -> DataFrame:
    """Place states with no deduplicated complaint, and their number of places."""
    p = places.groupBy("state").agg(F.count(F.lit(1)).alias("places"))
    c = complaints.select(F.col("state").alias("__cs")).distinct()
    return p.join(c, p["state"].eqNullSafe(c["__cs"]), "left_anti")


def states_without_places(places: DataFrame, complaints: DataFrame) -> DataFrame:
    """Complaint states matching no place, and their number of deduplicated complaints."""
    c = complaints.groupBy("state").agg(F.count(F.lit(1)).alias("complaints"))
    p = places.select(F.col("state").alias("__ps")).distinct()
    return c.join(p, c["state"].eqNullSafe(p["__ps"]), "left_anti")


def _column_profile(df: DataFrame, columns: list[str], *more) -> DataFrame:
    """``column_name, rows, null_rows, distinct_values`` of rows that each stand for ``times`` rows."""
    wide = df.agg(F.sum("times").alias("rows"), *[F.sum(F.when(F.col(c).isNull(), F.col("times"))).alias(f"null_{c}") for c in columns],
                  *[F.count_distinct(c).alias(f"distinct_{c}") for c in columns], *[e.alias(n) for n, e in more])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.col(f"null_{c}").alias("null_rows"),
                        F.col(f"distinct_{c}").alias("distinct_values")) for c in columns]
    extra = [F.struct(F.lit(n).alias("column_name"), F.col(n).alias("rows"), F.col(n).alias("null_rows"),
                      F.lit(0).cast("long").alias("distinct_values")) for n, _ in more]
    return wide.select(F.explode(F.array(*entries, *extra)).alias("r")).select("r.*")


def validate_merged_table(places: DataFrame, complaints: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct values of each merged column, without building the merge.

    A place stands in the merge once per complaint of its state, or once alone; a
    complaint once per place of its state. Counting both sides with these weights
    gives the merged table's counts.
    """
    p = places.select("zipcode", "major_city", F.col("state").alias("demographics_state"), "county")
    c = complaints.select("product", "issue", "company", F.col("state").alias("complaints_state"), "date_received")
    per_place = p.groupBy(F.col("demographics_state").alias("state")).agg(F.count("*").alias("times"))
    per_complaint = c.groupBy(F.col("complaints_state").alias("state")).agg(F.count("*").alias("n"))
    left = p.join(per_complaint, p["demographics_state"] == per_complaint["state"], "left").withColumn(
        "times", F.coalesce("n", F.lit(1)))
    right = c.join(per_place, c["complaints_state"] == per_place["state"])
    alone = [(name, F.count(F.when(F.col("n").isNull(), 1))) for name in c.columns]
    both = _column_profile(left, p.columns, *alone).union(_column_profile(right, c.columns))
    return both.groupBy("column_name").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("rows", "null_rows", "distinct_values")])


def fill_missing_states(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """``id, state, state_source``: a complaint's own state, or that of its zip code.

    A missing state is the one most demographic records of the five-digit zip code
    carry, else the one most records of its three-digit prefix carry; ties go to
    the state first in code-point order.
    """
    known = profiles.filter(F.col("zipcode").isNotNull() & F.col("state").isNotNull())

    def usual(key: Column, name: str) -> DataFrame:
        counts = known.groupBy(key.alias(name), "state").agg(F.count("*").alias("n"))
        return counts.groupBy(name).agg(F.min_by("state", F.struct(-F.col("n"), "state")).alias(f"{name}_state"))

    z = F.when(F.col("state").isNull(), F.col("raw_zip_code"))
    asked = current.select("id", "state", F.when(z.rlike(r"^[0-9]{5}\z"), z).alias("asked_zip"),
                           F.when((F.char_length(z) == 5) & z.rlike("^[0-9]{3}"), F.substring(z, 1, 3)).alias("asked_zip3"))
    by_zip, by_zip3 = usual(F.col("zipcode"), "zip"), usual(F.substring("zipcode", 1, 3), "zip3")
    return asked.join(by_zip, asked["asked_zip"] == by_zip["zip"], "left").join(
        by_zip3, asked["asked_zip3"] == by_zip3["zip3"], "left").select(
        "id", F.coalesce("state", "zip_state", "zip3_state").alias("state"),
        F.when(F.col("state").isNotNull(), "complaint").when(F.col("zip_state").isNotNull(), "zip")
        .when(F.col("zip3_state").isNotNull(), "zip3").alias("state_source"))


def dedup_collapse_report(clean: DataFrame) -> DataFrame:
    """Per complaint dedup group: the surviving (lowest) id, rows and distinct ids."""
    return clean.groupBy("product", "issue", "company", "state").agg(
        F.min("id").alias("surviving_id"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
    )


def company_name_variants(typed: DataFrame) -> DataFrame:
    """Company spellings that fold (case, white space) to the same text."""
    spellings = (
        typed.filter(F.col("company").isNotNull())
        .groupBy(fold_spelling("company").alias("folded"), "company")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.groupBy("folded")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("rows"),
            F.min_by("company", F.struct((-F.col("n")).alias("a"), F.col("company").alias("b"))).alias("canonical"),
        )
        .filter(F.col("variants") >= 2)
    )


def channel_mix_by_year(current: DataFrame) -> DataFrame:
    """Complaints per year received and channel, with the channel's share of the year."""
    counts = (
        current.filter(F.col("date_received").isNotNull())
        .groupBy(F.year("date_received").alias("year"), "submitted_via")
        .agg(_ids())
    )
    total = F.sum("complaints").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("complaints") / total)


def complaints_by_tag(current: DataFrame) -> DataFrame:
    """Complaint ids per consumer tag (comma-separated field, pieces trimmed)."""
    raw = F.col("raw_tags")
    pieces = F.transform(F.split(raw, ","), lambda p: trim_space(p))
    tags = F.when(is_blank_or_token(raw), F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.filter(pieces, lambda p: p != ""))
    )
    return current.select(F.explode(tags).alias("tag")).groupBy("tag").agg(_ids())


def place_per_zip(places: DataFrame) -> DataFrame:
    """One deduplicated place per integer zip code: the lowest RowID."""
    w = Window.partitionBy("zipcode").orderBy(F.col("RowID").asc())
    return (
        places.filter(F.col("zipcode").isNotNull())
        .withColumn("__r", F.row_number().over(w))
        .filter("__r = 1")
        .drop("__r")
    )


def enrich_complaints_with_place(current: DataFrame, places: DataFrame) -> DataFrame:
    """Each current complaint with the place of its five-digit zip code, if any."""
    z = F.col("raw_zip_code")
    c = current.select("id", z.alias("zip_code"), F.when(z.rlike(r"^[0-9]{5}\z"), z.cast("int")).alias("__zip"))
    p = place_per_zip(places).select(
        F.col("zipcode").alias("__pzip"), "major_city", "county",
        F.col("state").alias("place_state"), "population_2019",
    )
    return c.join(p, c["__zip"] == p["__pzip"], "left").select(
        "id", "zip_code", "major_city", "county", "place_state", "population_2019"
    )


def company_response_outcomes(current: DataFrame) -> DataFrame:
    """Per company, the count and share of each response outcome (NULLs form groups)."""
    counts = current.groupBy(
        "company", to_text("raw_company_response_to_consumer").alias("outcome")
    ).agg(_ids())
    total = F.sum("complaints").over(Window.partitionBy("company"))
    return counts.withColumn("share", F.col("complaints") / total)


def narrative_words(text: Column) -> Column:
    """Distinct words of a narrative: lower-cased letter runs, 3+ letters, not only 'x'."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
    return F.array_distinct(F.filter(words, lambda w: (F.char_length(w) >= 3) & ~w.rlike("^x+$")))


def narrative_term_counts_by_product(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words found in the most narratives of each product."""
    text = F.col("raw_consumer_complaint_narrative")
    words = current.filter(F.col("product").isNotNull() & ~is_blank_or_token(text)).select(
        "product", F.explode(narrative_words(text)).alias("word")
    )
    counts = words.groupBy("product", "word").agg(_ids())
    w = Window.partitionBy("product").orderBy(F.col("complaints").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def yearly_complaint_growth_by_company(current: DataFrame) -> DataFrame:
    """Complaints per company and year beside the year before, with the growth rate."""
    yearly = (
        current.filter(F.col("company").isNotNull() & F.col("date_received").isNotNull())
        .groupBy("company", F.year("date_received").alias("year"))
        .agg(_ids())
    )
    prior = yearly.select(
        F.col("company").alias("__pc"), (F.col("year") + 1).alias("__py"),
        F.col("complaints").alias("prior_year_complaints"),
    )
    out = yearly.join(
        prior, (yearly["company"] == prior["__pc"]) & (yearly["year"] == prior["__py"]), "left"
    ).select("company", "year", "complaints", F.coalesce("prior_year_complaints", F.lit(0)).alias("prior_year_complaints"))
    growth = F.when(
        F.col("prior_year_complaints") != 0,
        (F.col("complaints") - F.col("prior_year_complaints")) / F.col("prior_year_complaints"),
    )
    return out.withColumn("growth", growth)


def monthly_complaints_by_company(current: DataFrame) -> DataFrame:
    """Complaints per company and calendar month received beside the month before.

    Months are aggregated first (map-side partial counts), so the join to the
    previous month pairs aggregated rows only, one per company and month.
    """
    monthly = (
        current.filter(F.col("company").isNotNull() & F.col("date_received").isNotNull())
        .groupBy("company", F.trunc("date_received", "month").alias("month"))
        .agg(_ids())
    )
    prior = monthly.select(
        F.col("company").alias("__pc"), F.add_months("month", 1).alias("__pm"),
        F.col("complaints").alias("prior_month_complaints"),
    )
    out = monthly.join(
        prior, (monthly["company"] == prior["__pc"]) & (monthly["month"] == prior["__pm"]), "left"
    ).select("company", "month", "complaints",
             F.coalesce("prior_month_complaints", F.lit(0)).alias("prior_month_complaints"))
    growth = F.when(
        F.col("prior_month_complaints") != 0,
        (F.col("complaints") - F.col("prior_month_complaints")) / F.col("prior_month_complaints"),
    )
    return out.withColumn("growth", growth)


def daily_company_counts(current: DataFrame) -> DataFrame:
    """Complaint ids per company and day received."""
    return (
        current.filter(F.col("company").isNotNull() & F.col("date_received").isNotNull())
        .groupBy("company", F.col("date_received").alias("day"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _day_window(start: int, end: int):
    return Window.partitionBy("company").orderBy(F.unix_date("day")).rangeBetween(start, end)


def rolling_28d_complaints_by_company(current: DataFrame) -> DataFrame:
    """Trailing 28-day complaint count per company on each day it had complaints.

    The window runs over daily counts (at most one row per company and day),
    so a company holding many complaints still sends only its days to a task.
    """
    daily = daily_company_counts(current)
    return daily.select("company", "day", F.sum("count").over(_day_window(-27, 0)).alias("complaints_28d"))


def complaint_spikes_by_company(current: DataFrame, min_count: int = 10, factor: float = 3.0) -> DataFrame:
    """Days on which a company had at least ``min_count`` complaints and ``factor`` x its 28-day mean."""
    daily = daily_company_counts(current)
    prev = F.coalesce(F.sum("count").over(_day_window(-28, -1)), F.lit(0))
    with_base = daily.withColumn("baseline", prev / F.lit(28.0))
    return with_base.filter(
        (F.col("count") >= min_count) & (F.col("count") >= F.lit(factor) * F.col("baseline"))
    ).select("company", "day", "count", "baseline")


def daily_open_complaints_by_company(complaints: DataFrame, responses: DataFrame) -> DataFrame:
    """``company, day, opened, closed, open_at_end``: each company's backlog on days on which it changed.

    ``complaints`` has id, company and date_received. Only complaints with a
    response count. One closes on the day of its first final answer, never before it
    opened. Running sums go over daily counts, not over complaints.
    """
    final = ~F.col("response").isin("Acknowledged", "In progress")
    answered = responses.groupBy("complaint_id").agg(F.min(F.when(final, F.to_date("event_time"))).alias("answered_on"))
    known = complaints.filter(F.col("company").isNotNull() & (F.col("company") != "nan") & F.col("date_received").isNotNull())
    both = known.join(answered, known["id"] == answered["complaint_id"])
    none, one = F.lit(0), F.lit(1)
    changes = both.select("company", F.explode(F.array(
        F.struct(F.col("date_received").alias("day"), one.alias("opened"), none.alias("closed")),
        F.struct(F.when(F.col("answered_on").isNotNull(), F.greatest("answered_on", "date_received")).alias("day"),
                 none.alias("opened"), one.alias("closed")))).alias("c")).filter("c.day IS NOT NULL")
    daily = changes.groupBy("company", F.col("c.day").alias("day")).agg(
        F.sum("c.opened").alias("opened"), F.sum("c.closed").alias("closed"))
    so_far = Window.partitionBy("company").orderBy("day")
    return daily.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def complaint_rate_by_place_age(current: DataFrame, flat: DataFrame) -> DataFrame:
    """Complaints per product and 100,000 residents by the median age of the place, in steps of ten years."""
    age, people = F.col("median_age_total_2019"), F.col("population_2019")
    places = flat.filter(F.col("zipcode").rlike(r"^[0-9]{5}\z") & age.isNotNull() & people.isNotNull()).groupBy("zipcode").agg(
        F.min_by(F.struct(people.alias("people"), age.alias("age")), F.struct(-people, age)).alias("p")).select(
        "zipcode", "p.people", (F.floor(F.col("p.age") / 10) * 10).cast("int").alias("age_group"))
    residents = places.groupBy("age_group").agg(F.sum("people").alias("population_2019"))
    named = current.filter(F.col("product").isNotNull())
    counts = named.join(places, named["raw_zip_code"] == places["zipcode"]).groupBy("age_group", "product").agg(_ids())
    return counts.join(residents, "age_group").select(
        "age_group", "product", "complaints", "population_2019",
        F.when(F.col("population_2019") != 0, F.col("complaints") * 100000.0 / F.col("population_2019")).alias("per_100k"))


EARTH_KM = 6371.0


def complaint_density_by_place(current: DataFrame, places: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Complaints and residents within ``radius_km`` of each zip code, and their rate.

    Places are points on a sphere, sorted into cubes as wide as the radius, so near
    ones lie in the same cube or one next to it and only those are compared.
    """
    z = F.col("raw_zip_code")
    own = current.filter(z.rlike(r"^[0-9]{5}\z")).groupBy(z.cast("int").alias("zip")).agg(_ids("own"))
    spots = place_per_zip(places).filter((F.col("lat") != 0.0) & (F.col("lng") != 0.0))
    lat, lng = F.radians("lat"), F.radians("lng")
    points = spots.join(own, spots["zipcode"] == own["zip"], "left").select(
        "zipcode", "population_2019", F.coalesce("own", F.lit(0)).alias("own"),
        (F.cos(lat) * F.cos(lng) * EARTH_KM).alias("x"), (F.cos(lat) * F.sin(lng) * EARTH_KM).alias("y"), (F.sin(lat) * EARTH_KM).alias("z"))
    cell = [F.floor(F.col(a) / radius_km) for a in "xyz"]
    near = points.select("own", "population_2019", F.struct("x", "y", "z").alias("there"),
                         *[c.alias(f"c{a}") for a, c in zip("xyz", cell)])
    asked = points.select("zipcode", "x", "y", "z", *[c.alias(f"c{a}") for a, c in zip("xyz", cell)])
    for a in "xyz":
        steps = F.array(*[F.col(f"c{a}") + i for i in (-1, 0, 1)])
        asked = asked.withColumn(f"c{a}", F.explode(steps))
    chord = F.sqrt(sum((F.col(a) - F.col(f"there.{a}")) ** 2 for a in "xyz"))
    apart = 2 * EARTH_KM * F.asin(F.least(chord / (2 * EARTH_KM), F.lit(1.0)))
    found = asked.join(near, ["cx", "cy", "cz"]).filter(apart <= radius_km).groupBy("zipcode").agg(
        F.sum("own").alias("complaints"), F.sum("population_2019").cast("bigint").alias("population_2019"))
    return found.withColumn("per_100k", F.when(
        F.col("population_2019") != 0, F.col("complaints") * 100000.0 / F.col("population_2019")))
