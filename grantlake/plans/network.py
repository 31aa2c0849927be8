"""How central organisations are in the network of joint projects.

A walker at an organisation picks one of its projects and then one of that
project's organisations, or, now and then, any organisation at all. An
organisation's score is the share of steps that the walk spends there. The walk
goes over memberships and never lists pairs of organisations.

The scores solve a linear system that is symmetric if organisations are weighted
by their projects, with eigenvalues between ``1 - follow`` and 1. So conjugate
gradients (Saad, 2003) find them in a number of steps that grows at most with the
logarithm of the number of organisations, and in fewer the better the network is
connected. They end when what is left to correct at each organisation is below
``tolerance`` times what random jumps alone bring there; then no score is off by
more than that share. A step shuffles one number per membership in each direction;
the memberships themselves stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.staging import setting
from grantlake.plans.gold import StarModel, cached_model
from grantlake.sources.landing import stored

PART_PAIRS = 250_000  # memberships in a task, about


def walk_scores(members: DataFrame, group: str, member: str, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``member``, ``groups`` (how many it is in) and ``score`` for the distinct pairs in ``members``.

    Scores add up to 1. Every one is within ``tolerance`` of the exact one, in
    proportion.
    """
    pairs = members.select(group, member).where(F.col(group).isNotNull() & F.col(member).isNotNull()).distinct()
    pairs = stored(pairs, "network-pairs")
    degrees = pairs.groupBy(member).agg(F.count(F.lit(1)).alias("groups"))
    total = degrees.agg(F.count(F.lit(1)), F.sum("groups")).first()
    if not total[0]:
        return degrees.withColumn("score", F.lit(0.0))
    jump = (1 - follow) / total[0]

    # Without jumps, the walk would spend its steps in proportion to memberships: a good start.
    state = degrees.withColumn("score", F.col("groups") / total[1])
    state = state.withColumn("rest", F.lit(jump) - (1 - follow) * F.col("score"))
    state = stored(state.withColumn("step", F.col("rest")), "network-scores")
    left = [F.sum(F.col("rest") * F.col("rest") / F.col("groups")), F.max(F.abs("rest"))]
    size, most = state.agg(*left).first()
    # Memberships are dealt out by member and by group once, not in every step.
    parts = -(-total[1] // PART_PAIRS)
    by_member, by_group = (pairs.repartition(parts, key).persist() for key in (member, group))
    with setting(pairs.sparkSession, "spark.sql.shuffle.partitions", str(parts)):
        for dealt in (by_member, by_group):
            dealt.count()  # only then does the planner know how they are dealt out
        while most > tolerance * jump:
            # The step, carried one round of the walk further.
            shares = state.select(member, (F.col("step") / F.col("groups")).alias("share"))
            in_groups = by_member.join(shares, member).groupBy(group).agg(F.avg("share").alias("share"))
            walked = by_group.join(in_groups, group).groupBy(member).agg(F.sum("share").alias("walked"))
            change = F.col("step") - follow * F.col("walked")
            state = stored(state.join(walked, member).select(*state.columns, change.alias("change")), "network-scores")
            length = size / state.agg(F.sum(F.col("step") * F.col("change") / F.col("groups"))).first()[0]
            state = state.select(member, "groups", (F.col("score") + length * F.col("step")).alias("score"),
                                 (F.col("rest") - length * F.col("change")).alias("rest"), "step")
            before, (size, most) = size, state.agg(*left).first()
            state = state.withColumn("step", F.col("rest") + size / before * F.col("step"))
    by_member.unpersist()
    by_group.unpersist()
    return state.select(member, "groups", "score")


def organisation_rank(model: StarModel) -> DataFrame:
    """Every organisation of the funding fact with its projects and its score."""
    scores = walk_scores(model.fact_funding, "projectID", "org_sk")
    named = model.dim_organization.select("org_sk", "organisationID", "name", "country")
    return scores.join(named, "org_sk").select(
        "organisationID", "name", "country", F.col("groups").alias("projects"), "score")


def organisation_network_rank(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rank organisations by how central they are in the network of joint projects."""
    return organisation_rank(cached_model(spark, landed_dir))
