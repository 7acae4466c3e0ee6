"""The top of each volunteer's chain of referent volunteers, by pointer jumping.

Following links one hop at a time needs as many joins as the longest chain.
Here every volunteer keeps a pointer and the number of hops it stands for;
each round replaces a pointer by the pointer of its target and adds the hops,
so the hops covered double per round and a chain of length L is resolved in
about log2(L) rounds. A pointer that reaches a volunteer with no further link
is final. Volunteers whose chain runs into a cycle never get there: once a
round finalises nobody, the remaining ones are exactly those.

Each round's state is written to the shared work area and read back, so the
plan does not grow with the number of rounds and a lost executor only redoes
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelire.context import written_copy


def referent_chain_roots(q: DataFrame) -> DataFrame:
    """Per volunteer: the root of its referent chain, the chain length, and whether it cycles.

    A link to a NULL or to an id that is no volunteer ends the chain; a chain
    that comes back to a volunteer already visited (a self-reference included)
    is a cycle, with NULL root and depth.
    """
    ids = q.select(F.col("id").alias("_target"))
    links = q.select("id", "referent_volunteer")
    # One hop: the referent if it is a volunteer, else no next hop.
    first = links.join(ids, links["referent_volunteer"] == ids["_target"], "left").select(
        "id",
        F.when(F.col("_target").isNotNull(), F.col("referent_volunteer")).alias("ptr"),
        F.lit(1).cast("bigint").alias("hops"),
    )
    # done: ptr is NULL means the volunteer is its own root at depth 0.
    state = first.select(
        "id",
        F.coalesce(F.col("ptr"), F.col("id")).alias("ptr"),
        F.when(F.col("ptr").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("hops")).alias("hops"),
        F.col("ptr").isNull().alias("done"),
    )
    state = written_copy(state, "referent-chains")
    finished_before = state.filter("done").count()
    # Each round doubles the hops taken; once nobody reaches a root any more, the rest run in cycles.
    while True:
        target = state.select(
            F.col("id").alias("_t"), F.col("ptr").alias("_tptr"),
            F.col("hops").alias("_thops"), F.col("done").alias("_tdone"),
        )
        active = state.filter(~F.col("done"))
        stepped = active.join(target, active["ptr"] == target["_t"], "inner").select(
            "id",
            F.col("_tptr").alias("ptr"),
            (F.col("hops") + F.col("_thops")).alias("hops"),
            F.col("_tdone").alias("done"),
        )
        state = written_copy(state.filter("done").unionByName(stepped), "referent-chains")
        finished = state.filter("done").count()
        if finished == finished_before:
            break
        finished_before = finished
    return state.select(
        F.col("id").alias("queteur_id"),
        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("depth"),
        (~F.col("done")).alias("in_cycle"),
    )
