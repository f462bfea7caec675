"""Parallel computation of a set cover with no redundant sets."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.set_joins import set_sizes
from ledgerloom.plans.staging import materialize


def irredundant_cover(members: DataFrame) -> DataFrame:
    """Return `set_id`s that cover every member, each containing a member the others lack.

    In each iteration, every uncovered member votes for the largest set containing it, and sets
    with no votes are dropped. Any set that is then the only one containing some member is
    selected, and all its members are covered. The lowest-ranked set is always dropped or
    selected, which guarantees termination. Sizes are bucketed and the tie-breaking hash is
    reseeded each iteration, so that long chains converge quickly.
    """
    selected = [members.select("set_id").limit(0)]
    while not members.isEmpty():
        rank = F.struct(
            F.floor(F.log2("size") * 2),
            F.xxhash64(F.lit(len(selected)), "set_id"),
            "set_id",
        )
        votes = (
            members.join(set_sizes(members), "set_id")
            .groupBy("member")
            .agg(F.max(rank)["set_id"].alias("set_id"))
        )
        members = materialize(members.join(votes.select("set_id").distinct(), "set_id"))
        essential_sets = materialize(
            members.groupBy("member")
            .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
            .filter(F.col("holders") == 1)
            .select("set_id")
            .distinct()
        )
        covered_members = (
            members.join(essential_sets, "set_id").select("member").distinct()
        )
        members = materialize(members.join(covered_members, "member", "left_anti"))
        selected.append(essential_sets)
    return reduce(DataFrame.union, selected)
