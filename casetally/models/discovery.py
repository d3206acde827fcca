"""Discovery of an interpretable process model from the step log.

The model is a directly-follows graph. Each distinct transition counts once per case, so a case
with a very large number of steps cannot skew the model.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expm1,
    first,
    least,
    lit,
    percent_rank,
    row_number,
    when,
)

from casetally.functions.columns import is_final, sum_if
from casetally.operators.steps import aggregate_case_transitions
from casetally.sources.workspace import materialise

START, END = "(start)", "(end)"


def discover_process_model(
    steps: DataFrame, min_stage_share: float = 0.01, min_transition_share: float = 0.05
) -> DataFrame:
    """Return one row per edge of the process model, from `(start)` through the stages to `(end)`.

    A stage is dropped as noise if fewer than `min_stage_share` of cases enter it. A transition is
    dropped if it accounts for less than `min_transition_share` of both its source's outgoing and
    its target's incoming transitions, unless it is the most frequent of either. Cases still in
    progress contribute no edge to `(end)`.

    `position` is the typical order in which cases reach the stages. `kind` is `loop` if most of
    the edge's cases return to an already visited stage, otherwise `choice` if the stage has
    several outgoing edges and `sequence` if it has one. `probability` is the edge's share of its
    stage's retained transitions, and `typical_hours` is a geometric mean.
    """
    transitions = materialise(_count_transitions(steps))
    edges = _drop_rare_transitions(
        _filter_frequent_stages(transitions, min_stage_share), min_transition_share
    )
    stage_window = Window.partitionBy("stage")
    kind = (
        when(col("n_returning") > col("n_cases") / 2, "loop")
        .when(count("*").over(stage_window) > 1, "choice")
        .otherwise("sequence")
    )
    return edges.select(
        col("position").cast("long"),
        "stage",
        "next_stage",
        kind.alias("kind"),
        "n_cases",
        (col("n_cases") / F.sum("n_cases").over(stage_window)).alias("probability"),
        "typical_hours",
    )


def _count_transitions(steps: DataFrame) -> DataFrame:
    """Aggregate case counts and relative positions within cases by `stage` and `next_stage`.

    `next_stage` is null for a case's last step.
    """
    case_window = Window.partitionBy("case_id").orderBy("first_taken")

    def is_first_occurrence(stage_col: str) -> Column:
        return col("first_taken") == F.min("first_taken").over(
            Window.partitionBy("case_id", stage_col)
        )

    returns_to_start = col("next_stage") == first("stage").over(case_window)
    case_transitions = aggregate_case_transitions(steps).withColumns(
        {
            "place": percent_rank().over(case_window),
            "first_visit": is_first_occurrence("stage"),
            "returning": returns_to_start | ~is_first_occurrence("next_stage"),
        }
    )
    return case_transitions.groupBy("stage", "next_stage").agg(
        count("*").alias("n_cases"),
        count_if(col("place") == 0).alias("n_starting"),
        count_if("first_visit").alias("n_visiting"),
        count_if("returning").alias("n_returning"),
        sum_if(col("first_visit"), "place").alias("place_total"),
        expm1(avg("log_hours")).alias("typical_hours"),
    )


def _filter_frequent_stages(transitions: DataFrame, min_share: float) -> DataFrame:
    """Return the edges between start, end and the frequent stages, with each stage's position."""
    visits = transitions.groupBy("stage").agg(
        F.sum("n_starting").alias("n_starting"),
        F.sum("n_visiting").alias("n_visiting"),
        (F.sum("place_total") / F.sum("n_visiting")).alias("usual_place"),
    )
    total_cases = transitions.agg(F.sum("n_starting")).scalar()
    position_window = Window.orderBy(is_final(), "usual_place", "stage")
    frequent_stages = visits.filter(
        col("n_visiting") >= total_cases * min_share
    ).select("stage", row_number().over(position_window).alias("position"))
    start_edges = visits.filter(col("n_starting") > 0).select(
        lit(START).alias("stage"),
        lit(0).alias("position"),
        col("stage").alias("next_stage"),
        col("n_starting").alias("n_cases"),
    )
    stage_edges = transitions.filter(col("next_stage").isNotNull() | is_final()).join(
        frequent_stages, "stage"
    )
    return (
        stage_edges.unionByName(start_edges, allowMissingColumns=True)
        .join(frequent_stages.toDF("next_stage", "next_position"), "next_stage", "left")
        .filter(col("next_stage").isNull() | col("next_position").isNotNull())
        .fillna(END, subset="next_stage")
    )


def _drop_rare_transitions(edges: DataFrame, min_share: float) -> DataFrame:
    is_frequent = lit(False)
    for stage_col in ("stage", "next_stage"):
        window = Window.partitionBy(stage_col)
        threshold = least(
            F.sum("n_cases").over(window) * min_share, F.max("n_cases").over(window)
        )
        is_frequent |= col("n_cases") >= threshold
    return edges.withColumn("matters", is_frequent).filter("matters")
