"""Member segmentation by k-means clustering of activity counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, log1p

from swapshelf.insights.members import summarize_member_activity
from swapshelf.operators.frames import aggregate
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize, materialize_with_metric

ACTIVITY_FEATURES = ("given", "taken", "wishes", "votes", "comments")


def segment_members(db: Exchange, k: int, seed: int = 1) -> DataFrame:
    """Return each member's five activity counts and `segment`, clustering on log-scaled counts.

    Many members have identical counts, so the model is fitted to the distinct feature vectors,
    each weighted by its number of members.
    """
    wishes = aggregate(db.wishes(), ["id_users"], wishes="count(*)")
    members, member_count = materialize_with_metric(
        summarize_member_activity(db, wishes).select("user_id", *ACTIVITY_FEATURES)
    )
    if member_count == 0:
        return members.withColumn("segment", lit(0))

    features = array_to_vector(array(*(log1p(column) for column in ACTIVITY_FEATURES)))
    profiles = materialize(
        aggregate(members, ACTIVITY_FEATURES, members="count(*)").orderBy(
            *ACTIVITY_FEATURES
        )
    )
    model = KMeans(
        k=k,
        weightCol="members",
        predictionCol="segment",
        maxIter=50,
        tol=0.005,
        seed=seed,
    ).fit(profiles.withColumn("features", features))
    return model.transform(members.withColumn("features", features)).drop("features")
