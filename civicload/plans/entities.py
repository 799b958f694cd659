"""Entity resolution: company spellings and demographic records of one place.

Company clusters are the connected components of a graph whose links join each
spelling to its complaint ids and to its folded form. An id or a folded form with
many spellings is one node, never expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicload.functions import fold_spelling
from civicload.operators.components import connected_components


def cluster_company_names(typed: DataFrame) -> DataFrame:
    """``company, cluster, cluster_size``: spellings linked by folding or by a shared id.

    ``cluster`` is the smallest folded spelling in the component.
    """
    rows = typed.filter(F.col("company").isNotNull())
    spelling = F.concat(F.lit("c"), "company")
    links = rows.select(spelling.alias("a"), F.concat(F.lit("i"), F.col("id").cast("string")).alias("b")).union(
        rows.select(spelling, F.concat(F.lit("f"), fold_spelling("company"))))
    groups = connected_components(links)
    named = groups.filter(F.col("id").startswith("c")).select(F.substring("id", 2, 1 << 30).alias("company"), "component")
    clusters = named.groupBy("component").agg(
        F.min(fold_spelling("company")).alias("cluster"), F.count("*").alias("cluster_size"))
    return named.join(clusters, "component").select("company", "cluster", "cluster_size")


def resolve_place_entities(flat: DataFrame, max_km: float = 25.0) -> DataFrame:
    """One merged record per real place among records sharing zip code, city, state and county.

    Records of one place key are the same place when their coordinates lie
    within ``max_km`` of the key's median position (or are missing): such
    records are merged, taking the median of each coordinate and count, so one
    outlying copy cannot pull the result. A record farther away stays a place
    of its own. Output: the place key, ``place_no`` (1 for the merged core),
    ``records`` merged, and the merged coordinates and 2019/2010 totals.
    """
    key = ["zipcode", "major_city", "state", "county"]
    med = flat.groupBy(*[F.col(k).alias(f"__m_{k}") for k in key]).agg(
        F.median("lat").alias("__mlat"), F.median("lng").alias("__mlng"),
    )
    j = flat.join(med, [flat[k].eqNullSafe(med[f"__m_{k}"]) for k in key]).select(
        *key, "lat", "lng", "population_2019", "population_2010_census", "__mlat", "__mlng",
    )
    # Equirectangular distance in km: accurate to well under 1% at these spans.
    dx = F.radians(F.col("lng") - F.col("__mlng")) * F.cos(F.radians(F.col("__mlat")))
    dy = F.radians(F.col("lat") - F.col("__mlat"))
    km = F.sqrt(dx * dx + dy * dy) * F.lit(6371.0)
    core = F.col("lat").isNull() | F.col("lng").isNull() | (km <= max_km)
    tagged = j.withColumn(
        "place_no",
        F.when(core, F.lit(1)).otherwise(
            F.dense_rank().over(Window.partitionBy(*key).orderBy("lat", "lng")) + 1
        ),
    )
    return tagged.groupBy(*key, "place_no").agg(
        F.count(F.lit(1)).alias("records"),
        F.median("lat").alias("lat"),
        F.median("lng").alias("lng"),
        F.median("population_2019").cast("bigint").alias("population_2019"),
        F.median("population_2010_census").cast("bigint").alias("population_2010_census"),
    )
