"""Following links to any depth: the organisation tree and chains of resubmissions.

Both multiply the distance covered with every pass, so the number of passes is logarithmic in the
depth. Each pass is stored, which cuts the lineage, and both come to an end on cycles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
)

from casetally.functions.columns import sum_if, total_amount
from casetally.operators.cases import get_opened_cases
from casetally.operators.joins import lookup_join
from casetally.sources.workspace import materialise


def get_unit_ancestors(units: DataFrame) -> DataFrame:
    """Each `unit_id` with itself and with every unit above it as `ancestor_id`, once each."""
    known = units.select(col("unit_id").alias("ancestor_id"))
    nearest = explode(array_distinct(array("unit_id", "parent_unit_id")))
    pairs = units.select("unit_id", nearest.alias("ancestor_id")).join(
        known, "ancestor_id"
    )
    size_before = None
    while True:
        onward = pairs.select(col("unit_id").alias("via"), "ancestor_id")
        further = (
            pairs.withColumnRenamed("ancestor_id", "via")
            .join(onward, "via")
            .drop("via")
        )
        pairs = materialise(further.distinct())
        size = pairs.count()
        if size == size_before:
            return pairs
        size_before = size


def org_unit_rollup(cases: DataFrame, units: DataFrame) -> DataFrame:
    """Monthly intake of every unit together with all units beneath it.

    Cases are summed per month and unit before they are passed up the tree.
    """
    own = (
        get_opened_cases(cases)
        .groupBy("month", col("unit_id").alias("owner_id"))
        .agg(count("*").alias("n"), F.sum("amount").alias("amount"))
    )
    above = get_unit_ancestors(units).select(
        col("unit_id").alias("owner_id"), col("ancestor_id").alias("unit_id")
    )
    return (
        own.join(above, "owner_id")
        .groupBy("month", "unit_id")
        .agg(
            F.sum("n").alias("n_cases"),
            sum_if(col("owner_id") == col("unit_id"), "n").alias("n_own"),
            total_amount(),
        )
    )


def resolve_root_cases(links: DataFrame) -> DataFrame:
    """Follow `links` (one `prior_id` per `case_id`) to the first id that has no link of its own.

    Returns `case_id`, `root_case_id` and `depth`; cases in or leading into a cycle are left out.
    In each pass a case jumps to wherever its target has got to, and only the cases still under
    way are stored again. A pass that brings none to a root proves that they are all in cycles.
    """
    pointers = links.select(
        "case_id",
        col("prior_id").alias("target"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("at_root"),
    )
    jump = {
        "target": coalesce("next.target", "target"),
        "depth": col("depth") + coalesce("next.depth", lit(0)),
        "at_root": coalesce("next.at_root", lit(True)),
    }
    finished, n_before = pointers.limit(0), None
    while True:
        known = finished.unionByName(pointers)
        onward = known.select(
            col("case_id").alias("target"), struct(*jump).alias("next")
        )
        jumped = materialise(
            lookup_join(pointers, onward, "target").withColumns(jump).drop("next")
        )
        finished = finished.unionByName(jumped.filter("at_root"))
        pointers = jumped.filter(~col("at_root"))
        n_under_way = pointers.count()
        if n_under_way in (0, n_before):
            return finished.select(
                "case_id", col("target").alias("root_case_id"), "depth"
            )
        n_before = n_under_way


def resubmission_chains(headers: DataFrame) -> DataFrame:
    """Each case with the original that it goes back to, and that family's size and start.

    A case's predecessor is the smallest other registered case that its rows name. For a case
    that reaches no original, because of a cycle, everything but its id is null.
    """
    # Joins would add this filter to some uses only, which could then not share one shuffle.
    identified = headers.filter(col("case_id").isNotNull())
    cases = identified.groupBy("case_id").agg(F.min("opened_on").alias("opened_on"))
    named = headers.select("case_id", col("prior_case_id").alias("prior_id"))
    registered = cases.select(col("case_id").alias("prior_id"))
    links = materialise(
        lookup_join(
            named.filter(col("prior_id") != col("case_id")),
            registered,
            "prior_id",
            "inner",
        )
        .groupBy("case_id")
        .agg(F.min("prior_id").alias("prior_id"))
    )
    traced = resolve_root_cases(links)
    descendants = traced.groupBy(col("root_case_id").alias("case_id")).count()
    originals = (
        cases.join(links, "case_id", "left_anti")
        .join(descendants, "case_id", "left")
        .select(
            "case_id",
            col("case_id").alias("root_case_id"),
            lit(0).cast("long").alias("depth"),
            (coalesce("count", lit(0)) + 1).alias("family_size"),
            col("opened_on").alias("root_opened_on"),
        )
    )
    families = originals.filter(col("family_size") > 1).drop("case_id", "depth")
    resubmitted = links.select("case_id").join(traced, "case_id", "left")
    return originals.unionByName(lookup_join(resubmitted, families, "root_case_id"))
