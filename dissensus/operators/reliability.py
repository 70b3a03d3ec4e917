"""Inter-rater reliability, measured by Krippendorff's alpha for nominal data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.functions.labels import mask_contains
from dissensus.functions.moments import snap_to_zero
from dissensus.operators import features
from dissensus.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def _count_votes_per_comment(packed_df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count `verdicts` and per-emotion `votes` for multi-rater comments, using each rater's latest annotation."""
    masks = (
        F.max_by(f"chosen{part}", "seq").alias(f"chosen{part}")
        for part in taxonomy.parts
    )
    latest_df = (
        packed_df.filter(F.col("rater_id").isNotNull())
        .groupBy("comment_id", "rater_id")
        .agg(*masks)
    )
    votes = F.array(
        *(
            F.count_if(mask_contains("chosen", emotion, taxonomy))
            for emotion in taxonomy.emotions
        )
    )
    return (
        latest_df.groupBy("comment_id")
        .agg(F.count("*").alias("verdicts"), votes.alias("votes"))
        .filter("verdicts > 1")
    )


def compute_rater_reliability(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Compute `alpha` and the `comments`, `verdicts` and `votes` counts per community and emotion.

    Rows with a null `subreddit` aggregate over all communities. A comment counts towards every community that
    appears in any of its rows.

    Alpha is 1 for perfect agreement and 0 for chance agreement, regardless of the emotion's frequency or the number
    of raters per comment. It is null if the emotion was selected in all annotations or in none. No self-join of
    raters is needed: m annotations with v votes contain v * (m - v) disagreeing pairs.
    """
    packed_df = features.verdicts(annotations, taxonomy)
    comment_communities_df = packed_df.select(
        "comment_id", F.explode(F.array("subreddit", F.lit(None))).alias("subreddit")
    ).distinct()

    def aggregate_emotion(index: int, emotion: str) -> Column:
        votes = F.col("votes")[index]
        num_annotations = F.col("verdicts")
        disagreement = F.sum(
            votes.cast("double") * (num_annotations - votes) / (num_annotations - 1)
        )
        return F.struct(
            F.lit(emotion).alias("emotion"),
            F.sum(votes).alias("votes"),
            disagreement.alias("observed"),
        )

    totals_df = (
        _count_votes_per_comment(packed_df, taxonomy)
        .join(comment_communities_df, "comment_id")
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("comments"),
            F.sum("verdicts").alias("verdicts"),
            F.array(
                *(aggregate_emotion(*entry) for entry in enumerate(taxonomy.emotions))
            ).alias("emotions"),
        )
    )
    alpha = F.expr(
        "1 - try_divide((verdicts - 1) * observed, DOUBLE(votes) * (verdicts - votes))"
    )
    return totals_df.select("*", F.inline("emotions")).select(
        "subreddit",
        "emotion",
        "comments",
        "verdicts",
        "votes",
        snap_to_zero(alpha).alias("alpha"),
    )
