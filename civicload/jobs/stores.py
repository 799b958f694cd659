"""Tables made from complaints for particular uses: a star schema, a word index, consented narratives, added fields."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicload.functions import id_reject_reason, to_text
from civicload.jobs import core
from civicload.plans import complaints as cp
from civicload.plans import loads as lp
from civicload.plans.demographics import PLACE_KEY
from civicload.plans.reports import place_per_zip
from civicload.sources.publish import (
    Staged, change_columns, commit, expire_versions, is_published, last_commit, lasting_root, new_run_root, publish,
    read_published, stage, stage_parts, versions, written,
)
from civicload.sources.table_columns import TableColumn
from civicload.sources.tables import Tables

log = logging.getLogger(__name__)


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]):
    """Equal in all columns, with NULL a value like others; the right ones have a name with two underscores ahead."""
    return reduce(and_, [left[c].eqNullSafe(right[f"__{c}"]) for c in columns])


def _dimension(spark: SparkSession, root: str, name: str, members: DataFrame, identity: Sequence[str]) -> Staged:
    """Stage the members of a dimension with a ``<name>_key`` each; those known from earlier runs keep theirs.

    Members that are gone stay, since older facts may name them.
    """
    key = f"{name}_key"
    if not is_published(spark, root, name):
        return stage(members.withColumn(key, F.monotonically_increasing_id() + 1), root, name)
    stored = read_published(spark, root, name)
    known = stored.select(*[F.col(c).alias(f"__{c}") for c in identity], key)
    taken = stored.agg(F.max(key)).first()[0] or 0
    kept = members.join(known, _same(members, known, identity), "left").select(
        *members.columns, F.coalesce(key, F.monotonically_increasing_id() + taken + 1).alias(key))
    now = members.select(*[F.col(c).alias(f"__{c}") for c in identity])
    return stage(kept.unionByName(stored.join(now, _same(stored, now, identity), "left_anti")), root, name)


def complaint_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store current complaints as facts beside companies, issues and places; returns the facts read back through their keys.

    Reports can join complaints to places without the rows that a merge by state
    repeats. All four tables change in one step.
    """
    t = Tables(spark, data_dir)
    root = root or lasting_root(spark, data_dir, "complaint_star_schema")
    current = written(cp.current_rows(t.complaint_rows, t.landed_files, "zip_code").drop("source_file", "line_no"), "current")
    staged = [_dimension(spark, root, "company", current.select("company").distinct(), ["company"]),
              _dimension(spark, root, "issue", current.select("product", "issue").distinct(), ["product", "issue"]),
              _dimension(spark, root, "place", core.dedup_demographics(spark, data_dir), PLACE_KEY)]
    companies, issues, places = (spark.read.parquet(s.path) for s in staged)
    companies = companies.withColumnRenamed("company", "__company")
    issues = issues.withColumnsRenamed({"product": "__product", "issue": "__issue"})
    here = core.dedup_demographics(spark, data_dir).select(*[F.col(c).alias(f"__{c}") for c in PLACE_KEY])
    places = place_per_zip(places.join(here, _same(places, here, PLACE_KEY), "left_semi")).select(F.col("zipcode").alias("__zip"), "place_key")
    zip_code = F.col("raw_zip_code")
    facts = (
        current.join(companies, _same(current, companies, ["company"])).join(issues, _same(current, issues, ["product", "issue"]))
        .join(places, F.when(zip_code.rlike(r"^[0-9]{5}\z"), zip_code.cast("int")) == F.col("__zip"), "left")
        .select("id", "state", "submitted_via", "date_received", "company_key", "issue_key", "place_key"))
    commit(spark, root, [*staged, stage(facts, root, "complaint")])
    return read_star(spark, root)


def read_star(spark: SparkSession, root: str) -> DataFrame:
    """Each stored complaint with its company, issue and place."""
    company, issue, place, facts = (read_published(spark, root, name) for name in ("company", "issue", "place", "complaint"))
    place = place.select("place_key", "zipcode", "major_city", "county", "population_2019")
    return facts.join(company, "company_key").join(issue, "issue_key").join(place, "place_key", "left").select(
        *cp.COMPLAINT_COLUMNS, "zipcode", "major_city", "county", "population_2019")


WORD_FOLDERS = 64


def _words(text) -> F.Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def _folder(word) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_FOLDERS)).cast("string")


def current_narratives(raw: DataFrame, landed_files: DataFrame) -> DataFrame:
    """``id, narrative`` of each current complaint that has one; of tied rows the smallest text counts."""
    good = raw.filter(id_reject_reason("complaint_id").isNull())
    typed = good.select(*cp.typed_projection(good), F.col("consumer_complaint_narrative").alias("narrative"))
    latest = Window.partitionBy("id").orderBy(*cp.latest_first()[:2])
    rows = cp.with_landing(typed, landed_files).withColumn("__rank", F.rank().over(latest)).filter("__rank = 1")
    return rows.groupBy("id").agg(F.min("narrative").alias("narrative")).filter(to_text("narrative").isNotNull())


def index_narratives(narratives: DataFrame, root: str) -> None:
    """Store for each word the narratives that hold it, in folders by word, and how long narratives are."""
    spark = narratives.sparkSession
    split = written(narratives.select("id", F.sort_array(_words(F.col("narrative"))).alias("words")), "narrative_words")
    # Equal words are neighbours, so they are counted within each narrative. Grouping by word
    # and narrative instead would hold all pairs of a task's input in memory.
    length = F.size("words")
    starts = F.filter(F.transform("words", lambda word, i: F.when((i == 0) | (word != F.get("words", i - 1)), i)), lambda i: i.isNotNull())
    runs = F.transform("starts", lambda i, k: F.struct(
        F.get("words", i).alias("word"), (F.coalesce(F.get("starts", k + 1), length) - i).cast("bigint").alias("times")))
    held = split.withColumn("starts", starts).select("id", length.alias("length"), F.explode(runs).alias("run")).select(
        "run.word", "id", "length", "run.times")
    about = split.agg(F.count("*").alias("narratives"), F.avg(F.size("words")).alias("mean_length"))
    commit(spark, root, [*stage_parts(held.withColumn("folder", _folder("word")), root, "narrative_words", "folder"), stage(about, root, "narrative_lengths")])


def search_index(spark: SparkSession, root: str, query: str) -> DataFrame:
    """``id, score`` of the narratives that hold all words of ``query``, by BM25 relevance; reads only the folders of these words."""
    split = spark.range(1).select(F.array_distinct(_words(F.lit(query))).alias("words"))
    words, folders = split.select("words", F.transform("words", _folder)).first()
    hits = read_published(spark, root, "narrative_words", parts=folders).filter(F.col("word").isin(words))
    found = hits.groupBy("word").agg(F.count("*").alias("n"))
    about = read_published(spark, root, "narrative_lengths").first()
    rarity = F.log(1 + (F.lit(about["narratives"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(about["mean_length"] or 1.0))
    return hits.join(found, "word").groupBy("id").agg(F.sum(rarity * weight).alias("score"), F.count("*").alias("n")).filter(
        F.col("n") == len(words)).select("id", "score")


def search_narratives(spark: SparkSession, data_dir: str, root: str | None = None, query: str = "identity theft") -> DataFrame:
    """Search the current narratives for all words of ``query``; a lasting ``root`` keeps the index for further queries."""
    root = root or new_run_root(spark, "search_narratives")
    if not is_published(spark, root, "narrative_words"):
        t = Tables(spark, data_dir)
        index_narratives(current_narratives(t.complaint_rows, t.landed_files), root)
    return search_index(spark, root, query)


def publish_consented_narratives(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish ``id, product, narrative`` of the complaints whose latest delivery has a narrative and consent to publish it.

    Older versions would still show withdrawn narratives, so they expire at once.
    Unchanged contents aren't published again.
    """
    t = Tables(spark, data_dir)
    root, name = root or lasting_root(spark, data_dir, "publish_consented_narratives"), "consented_narratives"
    text = F.col("raw_consumer_complaint_narrative")
    rows = cp.current_rows(t.complaint_rows, t.landed_files, "consumer_consent_provided", "consumer_complaint_narrative")
    agreed = rows.filter((F.col("raw_consumer_consent_provided") == "Consent provided") & to_text(text).isNotNull()).select(
        "id", "product", text.alias("narrative"))
    new = written(agreed, name)
    if is_published(spark, root, name):
        old = read_published(spark, root, name)
        if old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty():
            return old
    publish(new, root, name)
    left = expire_versions(spark, root, name, [number for number, _ in versions(spark, root, name)])
    if left:
        log.warning("withdrawn narratives may remain in folders that another run wrote; remove them: %s", left)
    return read_published(spark, root, name)


def add_complaint_fields(spark: SparkSession, data_dir: str, root: str | None = None,
                         fields: Sequence[str] = ("sub_product", "zip_code", "tags", "company_response_to_consumer")) -> DataFrame:
    """Add raw complaint fields to the stored complaints, filled from the current delivery of each.

    Missing values are NULL, and so are fields of complaints that no archive delivers.
    An unknown field fails before anything is written. Later loads may bring the
    added fields or leave them out.
    """
    t = Tables(spark, data_dir)
    if unknown := set(fields) - set(t.complaint_rows.columns):
        raise ValueError(f"complaints have no fields {sorted(unknown)}")
    root = root or new_run_root(spark, "add_complaint_fields")
    lp.seed_table(t.stored_complaints, root, "complaints")
    seen = last_commit(spark, root)
    stored = read_published(spark, root, "complaints").drop(*fields)
    rows = cp.current_rows(t.complaint_rows, t.landed_files, *fields)
    added = rows.select(F.col("id").alias("__id"), *[to_text(f"raw_{f}").alias(f) for f in fields])
    publish(stored.join(added, F.col("id") == F.col("__id"), "left").drop("__id"), root, "complaints", read=seen)
    return read_published(spark, root, "complaints")


def load_complaints_with_responses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load complaints that aren't stored yet together with the company's response, which the stored table has no column for.

    The table gets the column ``company_response``, and ``submitted_via`` becomes
    ``channel``. Stored rows aren't rewritten; they have no response.
    """
    t = Tables(spark, data_dir)
    root = root or new_run_root(spark, "load_complaints_with_responses")
    lp.seed_table(t.stored_complaints.select(*cp.COMPLAINT_COLUMNS), root, "complaints")
    if "channel" not in read_published(spark, root, "complaints").columns:
        change_columns(spark, root, "complaints", {"submitted_via": "channel"}, [TableColumn("company_response", "string")])
    rows = cp.current_rows(t.complaint_rows, t.landed_files, "company_response_to_consumer")
    new = rows.withColumnRenamed("submitted_via", "channel").withColumns({
        "id": F.col("id").cast("bigint"), "company_response": to_text("raw_company_response_to_consumer")})
    return lp.append_new(new, root, "complaints")[0]
