"""Learned estimates with Spark ML: product and topic from narrative, timely response, 2019 population.

Training and scoring are distributed (hashed term features, chi-square selection and
logistic regression fit by aggregations over partitions); nothing is
collected but the fitted coefficients. Held-out rows are chosen by a fixed
rule on the key, so every run splits the data the same way.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    CountVectorizer, FeatureHasher, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer,
    UnivariateFeatureSelector,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicload.plans.reports import narrative_words
from civicload.sources.publish import written

HASH_FEATURES = 1 << 16
SELECTED_TERMS = 300


def classify_product(current: DataFrame, held_out: F.Column) -> DataFrame:
    """Predict ``product`` from the narrative for rows where ``held_out``; train on the rest.

    Text is lower-cased and split into letter runs; words and word pairs are
    hashed into presence features, the ``SELECTED_TERMS`` most telling ones
    (chi-square against the product) are kept, and a multinomial logistic
    regression gives the most likely product seen in training. Keeping few
    terms stops the model from fitting the filler words of the narratives.
    """
    text = F.col("raw_consumer_complaint_narrative")
    rows = current.filter(F.col("product").isNotNull() & text.isNotNull()).select(
        "id", "product", text.alias("narrative"), held_out.alias("__held")
    )
    split = Pipeline(stages=[
        RegexTokenizer(inputCol="narrative", outputCol="words", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=HASH_FEATURES, binary=True),
    ]).fit(rows)
    # Each step of the training reads the features again, but not the texts.
    hashed = written(split.transform(rows).select("id", "product", "tf", "__held"), "narrative_terms")
    train, test = hashed.filter(~F.col("__held")), hashed.filter(F.col("__held"))
    labels = StringIndexer(inputCol="product", outputCol="label").fit(train)
    model = Pipeline(stages=[
        UnivariateFeatureSelector(featuresCol="tf", outputCol="features", labelCol="label",
                                  selectionMode="numTopFeatures")
        .setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(SELECTED_TERMS),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]).fit(labels.transform(train))
    scored = model.transform(test.drop("product"))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_product", labels=labels.labels)
    return to_name.transform(scored).select("id", "predicted_product")


def narrative_topics(current: DataFrame, topics: int = 10, name_words: int = 5, vocabulary: int = 20_000,
                     common: float = 0.3, rounds: int = 50) -> DataFrame:
    """``id, topic, topic_words, share``: the main topic of each narrative.

    Topics are learned from all narratives by latent Dirichlet allocation over
    the words each one holds. Words in more than the share ``common`` of the
    narratives say nothing about a topic and are left out; of the others the
    ``vocabulary`` found in most narratives count, which bounds the model. A topic
    is named by its ``name_words`` leading words, and ``share`` is how much of the
    narrative belongs to it. Complaints without a narrative have no row. A narrative
    of left-out words alone gets the topic that most others have, with a share of 0.
    """
    text = F.col("raw_consumer_complaint_narrative")
    rows = written(current.filter(F.trim(text) != "").select("id", narrative_words(text).alias("words")), "narratives")
    if rows.isEmpty():
        return rows.select("id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("array<string>").alias("topic_words"),
                           F.lit(None).cast("double").alias("share"))
    # A limit of at least 2 lets the words of a single narrative count. If all words are common, all count.
    most = max(2.0, common * rows.count())
    if rows.select(F.explode("words").alias("word")).groupBy("word").count().where(F.col("count") <= most).isEmpty():
        most = float(2 ** 62)
    terms = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary, maxDF=most).fit(rows)
    # Every round of the training reads all counts, so words are counted once.
    counted = written(terms.transform(rows).select("id", "features"), "narrative_counts")
    model = LDA(k=topics, maxIter=rounds, seed=0).fit(counted)
    # One row per topic: the names are bounded by the number of topics.
    leading = [[terms.vocabulary[i] for i in r["termIndices"]]
               for r in model.describeTopics(name_words).orderBy("topic").collect()]
    names = F.array(*[F.array(*map(F.lit, words)) for words in leading])
    shares = model.transform(counted).select("id", vector_to_array("topicDistribution").alias("shares"))
    share = F.array_max("shares")
    found = F.when(share > 0, F.array_position("shares", share).cast("int"))
    scored = written(shares.select("id", found.alias("topic"), share.alias("share")), "topics")
    usual = scored.where("topic is not null").groupBy("topic").count().orderBy(F.desc("count"), "topic").first()["topic"]
    topic = F.coalesce("topic", F.lit(usual))
    return scored.select("id", topic.alias("topic"), F.get(names, topic - 1).alias("topic_words"), "share")


def predict_timely(current: DataFrame, held_out: F.Column) -> DataFrame:
    """Probability of a timely answer from company, product, state and channel.

    Attributes are hashed into a fixed number of features, so the model doesn't grow
    with the number of companies and no list of them is made. A strongly regularised
    logistic regression is fit on the training rows: most companies have few
    complaints, and weak regularisation lets their weights fit noise.
    """
    cats = ["company", "product", "state", "submitted_via"]
    answered = current.filter(F.col("raw_timely_response").isin("Yes", "No")).select(
        "id", *[F.coalesce(F.col(c), F.lit("\u0000missing")).alias(c) for c in cats],
        (F.col("raw_timely_response") == "Yes").cast("double").alias("label"), held_out.alias("__held"),
    )
    train, test = answered.filter(~F.col("__held")), answered.filter(F.col("__held"))
    hashed = FeatureHasher(inputCols=cats, outputCol="features", numFeatures=HASH_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.3, elasticNetParam=0.0, maxIter=50)
    model = Pipeline(stages=[hashed, lr]).fit(train)
    return model.transform(test).select("id", vector_to_array("probability")[1].alias("p_timely"))


def impute_population_2019(flat: DataFrame, held_out: F.Column) -> DataFrame:
    """Estimate 2019 population from the 2010 census count and the place's growth.

    The growth factor is the median 2019/2010 ratio of training records in the
    same county, else the same state, else all records (approximate medians,
    computed as grouped sketches). Output rows: records with a 2010 count whose
    2019 count is missing or held out.
    """
    rows = flat.filter(F.col("population_2010_census").isNotNull()).withColumn("__held", held_out)
    train = rows.filter(F.col("population_2019").isNotNull() & ~F.col("__held") & (F.col("population_2010_census") > 0))
    ratio = (F.col("population_2019") / F.col("population_2010_census")).alias("r")
    t = train.select("state", "county", ratio)
    by_county = t.groupBy("state", "county").agg(F.percentile_approx("r", 0.5, 1000).alias("r_county"))
    by_state = t.groupBy("state").agg(F.percentile_approx("r", 0.5, 1000).alias("r_state"))
    overall = t.select(F.percentile_approx("r", 0.5, 1000)).scalar()
    target = rows.filter(F.col("population_2019").isNull() | F.col("__held"))
    est = (
        target.join(by_county, ["state", "county"], "left").join(by_state, ["state"], "left")
        .withColumn("r_all", overall)
    )
    growth = F.coalesce("r_county", "r_state", "r_all", F.lit(1.0))
    return est.select(
        "source_file", "record_no", F.col("population_2019").isNotNull().alias("held_out"),
        F.greatest(F.lit(0.0), F.col("population_2010_census") * growth).alias("population_2019_est"),
    )
