"""Outcome probabilities per stage, modelling each year's transitions as a Markov chain."""

import heapq
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.operators.steps import get_completed_stays
from casetally.process import FINAL_STAGES


def stage_outcome_odds(steps: DataFrame) -> DataFrame:
    """Return the absorption probability of each outcome per year and non-final stage.

    Transitions are aggregated to one row per year and stage pair. Each year is then solved exactly
    by state elimination: stages are removed one at a time and their incoming transitions are
    redistributed to their successors. The least connected stages are eliminated first, which keeps
    large numbers of spurious stage names cheap. The algorithm is subtraction-free, so loops with a
    very low exit probability lose no precision.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def eliminate_states(transitions: pa.Table) -> pa.Table:
        out_edges = defaultdict(Counter)
        predecessors = defaultdict(set)
        for row in transitions.to_pylist():
            out_edges[row["stage"]][row["next_stage"]] = row["count"]
            predecessors[row["next_stage"]].add(row["stage"])

        exit_probs = {}
        heap = sorted((0, stage) for stage in out_edges)
        while heap:
            queued_cost, stage = heapq.heappop(heap)
            if (cost := len(predecessors[stage]) * len(out_edges[stage])) > queued_cost:
                heapq.heappush(heap, (cost, stage))
                continue
            # Self-loops do not affect the outcome. A stage with no other exit reaches no outcome.
            outgoing = {
                dst: n for dst, n in out_edges.pop(stage).items() if dst != stage
            } or {None: 1}
            total = sum(outgoing.values())
            exit_probs[stage] = {dst: n / total for dst, n in outgoing.items()}
            incoming = {
                src: out_edges[src].pop(stage)
                for src in predecessors.pop(stage) - {stage}
            }
            for dst, prob in exit_probs[stage].items():
                predecessors[dst].discard(stage)
                predecessors[dst].update(incoming)
                for src, weight in incoming.items():
                    out_edges[src][dst] += weight * prob

        columns = {
            "year": [transitions["year"][0].as_py()] * len(exit_probs),
            "stage": list(exit_probs),
        }
        for outcome in FINAL_STAGES:
            outcome_probs = defaultdict(float, {outcome: 1.0})
            for stage, outgoing in reversed(exit_probs.items()):
                outcome_probs[stage] = min(
                    sum(prob * outcome_probs[dst] for dst, prob in outgoing.items()),
                    1.0,
                )
            columns[f"p_{outcome}"] = [outcome_probs[stage] for stage in exit_probs]
        return pa.table(columns)

    year = F.year("month").cast("long").alias("year")
    transition_counts = (
        get_completed_stays(steps).groupBy(year, "stage", "next_stage").count()
    )
    schema = ", ".join(
        [
            "year BIGINT, stage STRING",
            *(f"p_{outcome} DOUBLE" for outcome in FINAL_STAGES),
        ]
    )
    return transition_counts.groupBy("year").applyInArrow(eliminate_states, schema)
