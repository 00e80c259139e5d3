"""Topics of texts, found by clustering all of them by their words.

A text's words become a TF-IDF vector, hashed to a fixed number of terms, and
random projections shorten it.  K-means then groups what sets each text apart
from the average text of its language, so languages alone make no topics.
Texts without words have no topic.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, BucketedRandomProjectionLSH, HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm.storage import ScratchTables, materialize

TOPICS = 10
TERMS = 1 << 13
#: Random directions that a text's terms are projected on.
DIRECTIONS = 32
#: Step to which projections are rounded; those of a text are about 0.01 long.
STEP = 1e-5
SEED = 7


def place_texts(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """``rows`` with ``place`` instead of ``text``: its projected TF-IDF vector, null without words."""
    others = [c for c in rows.columns if c != "text"]
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\s\p{Punct}]+"), "")
    counts = HashingTF(inputCol="words", outputCol="counts", numFeatures=TERMS).transform(rows.withColumn("words", words))
    with ScratchTables(rows.sparkSession) as scratch:
        counted = scratch.write(counts.select(*others, "counts", (F.size("words") > 0).alias("spoken")), "word-counts")
        if counted.isEmpty():
            return materialize(counted.select(*others, F.lit(None).cast("array<float>").alias("place")), "text-places")
        weighted = IDF(inputCol="counts", outputCol="weights").fit(counted).transform(counted)
        unit = Normalizer(inputCol="weights", outputCol="unit").transform(weighted)
        directions = BucketedRandomProjectionLSH(inputCol="unit", outputCol="steps", bucketLength=STEP, numHashTables=DIRECTIONS, seed=seed)
        steps = F.transform("steps", lambda step: vector_to_array(step)[0].cast("float"))
        return materialize(directions.fit(unit).transform(unit).select(*others, F.when(F.col("spoken"), steps).alias("place")), "text-places")


def find_topics(rows: DataFrame, topics: int = TOPICS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``topic`` instead of ``text``: the number of its cluster, as a string.

    Needs ``text`` and ``lang``.
    """
    placed = place_texts(rows, seed)
    others = [c for c in placed.columns if c != "place"]
    means = placed.groupBy(F.col("lang").alias("of")).agg(F.array(*[F.avg(F.col("place")[i]) for i in range(DIRECTIONS)]).alias("mean"))
    apart = F.zip_with("place", "mean", lambda at, mean: at - mean)
    centred = placed.join(means, F.col("lang").eqNullSafe(F.col("of")), "left").withColumn(
        "apart", array_to_vector(F.coalesce(apart, F.array_repeat(F.lit(0.0), DIRECTIONS)))
    )
    ready = Normalizer(inputCol="apart", outputCol="features").transform(centred)
    known = F.col("place").isNotNull()
    spoken = ready.where(known).select("features")
    if spoken.isEmpty():
        return placed.select(*others, F.lit(None).cast("string").alias("topic"))
    # by row, since the solver by block fails on fewer distinct texts than topics
    clusters = KMeans(k=topics, seed=seed, predictionCol="cluster", solver="row").fit(spoken)
    return clusters.transform(ready).select(*others, F.when(known, (F.col("cluster") + 1).cast("string")).alias("topic"))
