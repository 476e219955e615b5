"""Reporting chains: follow each employee's ``reports_to`` line to its top.

Chains are resolved by pointer doubling: every round joins each unresolved
employee with the state of the employee it currently points at, so the
distance covered doubles per round and ``ceil(log2(n)) + 1`` rounds settle
every chain of ``n`` employees.  A chain still unresolved after that must
revisit an employee, so it is a cycle.  Each round is one equi-join on a
unique key (one state row per employee), and lineage is cut with
``checkpoint()`` so the plan does not grow with the rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def reporting_chains(employees: DataFrame) -> DataFrame:
    """``employee_id, top_id, depth, status`` for one extract's employees.

    ``status`` is ``ok`` when the chain reaches someone who reports to
    nobody (``top_id`` is them, ``depth`` the steps), ``broken`` when it
    reaches an id missing from the extract (``top_id`` is the last employee
    present) and ``cycle`` when it revisits an employee (``top_id`` and
    ``depth`` NULL).
    """
    spark = employees.sparkSession
    checkpoint_dir(spark)
    people = employees.select("employee_id", "reports_to").distinct()
    present = people.select(F.col("employee_id").alias("reports_to"), F.lit(True).alias("_present"))
    start = people.join(present.dropDuplicates(["reports_to"]), "reports_to", "left").select(
        "employee_id",
        F.when(F.col("reports_to").isNull() | F.col("_present").isNull(), F.col("employee_id"))
        .otherwise(F.col("reports_to")).alias("anchor"),
        F.when(F.col("reports_to").isNull() | F.col("_present").isNull(), F.lit(0)).otherwise(F.lit(1))
        .alias("depth"),
        F.when(F.col("reports_to").isNull(), F.lit("ok"))
        .when(F.col("_present").isNull(), F.lit("broken")).alias("status"),
    )
    state = start.checkpoint()
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        target = state.select(F.col("employee_id").alias("anchor"), F.col("anchor").alias("_next"),
                              F.col("depth").alias("_d"), F.col("status").alias("_s"))
        # Resolved employees nearly all share the top manager as anchor; they stay out of the join.
        stepped = state.where(F.col("status").isNull()).join(target, "anchor", "left").select(
            "employee_id", F.col("_next").alias("anchor"), (F.col("depth") + F.col("_d")).alias("depth"),
            F.col("_s").alias("status"))
        state = state.where(F.col("status").isNotNull()).select(*stepped.columns).unionByName(stepped).checkpoint()
        if state.where(F.col("status").isNull() & (F.col("depth") < n)).limit(1).count() == 0:
            break
    resolved = F.col("status").isNotNull()
    return state.select(
        "employee_id",
        F.when(resolved, F.col("anchor")).alias("top_id"),
        F.when(resolved, F.col("depth")).cast("int").alias("depth"),
        F.coalesce(F.col("status"), F.lit("cycle")).alias("status"),
    )
