"""What was known of a customer when a contract was issued, and the premium that it speaks for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinseg.session import cut_lineage, new_work_dir
from clinseg.sources.sinks import write_table

#: Contracts that a type needs for a fit.
LEAST_CONTRACTS = 10
#: Age and risk of a type's contracts are one line if less than this share of their spread is off it.
_ON_A_LINE = 1e-10


def underwriting_snapshot(contracts: DataFrame, notes: DataFrame) -> DataFrame:
    """The customer's notes dated no later than each contract: how many, and age and risk on the latest of their dates.

    ``notes`` has ``customer_id, collection_date, age, risk_score`` for each record.  Notes and contracts are first brought to one row for
    each customer and date, so that a customer's rows in the window are bounded by the calendar, however many notes and contracts there are.
    """
    contracts = contracts.select("contract_id", "customer_id", "issue_date").dropDuplicates(["contract_id"])
    day = F.col("collection_date")
    noted = notes.filter(day.isNotNull()).groupBy("customer_id", day.alias("day")).agg(F.count("*").alias("n"), F.avg("age").alias("age"), F.avg("risk_score").alias("risk_score"))
    issued = contracts.select("customer_id", F.col("issue_date").alias("day")).filter("day is not null").distinct()
    so_far = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (
        noted.withColumn("issued", F.lit(False))
        .unionByName(issued.withColumn("issued", F.lit(True)), allowMissingColumns=True)
        .select(
            "customer_id", F.col("day").alias("issue_date"), "issued", F.sum("n").over(so_far).alias("notes"),
            F.max(F.when(~F.col("issued"), F.col("day"))).over(so_far).alias("note_date"),
            *(F.last(x, ignorenulls=True).over(so_far).alias(x) for x in ("age", "risk_score")))
        .filter("issued and notes > 0").drop("issued")
    )
    return contracts.join(known, ["customer_id", "issue_date"], "left").select(
        "contract_id", "customer_id", "issue_date", F.coalesce("notes", F.lit(0)).alias("notes"), "note_date", "age", "risk_score",
        F.date_diff("issue_date", "note_date").alias("days_old"))


def risk_based_premiums(contracts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The premium that age and risk speak for, by a least-squares plane through the premiums of each contract type.

    ``snapshot`` is that of ``underwriting_snapshot``; contracts without notes or type get no row.  Negative and missing premiums aren't fitted
    on.  ``expected_premium`` is null for types with under ``LEAST_CONTRACTS`` contracts to fit on, or whose ages and risks lie on one line.
    """
    typed = contracts.filter("contract_type is not null").select("contract_id", F.lower("contract_type").alias("contract_type"), "premium_amount").dropDuplicates(["contract_id"])
    rows = cut_lineage(typed.join(snapshot.filter("age is not null").select("contract_id", "age", "risk_score"), "contract_id"))
    a, r, p = "age", "risk_score", "premium_amount"
    sums = rows.filter("premium_amount >= 0").groupBy("contract_type").agg(
        F.count("*").alias("fitted"), *(F.avg(x).alias(f"mean_{x}") for x in (a, r, p)), F.var_pop(a).alias("aa"), F.var_pop(r).alias("rr"),
        F.covar_pop(a, r).alias("ar"), F.covar_pop(a, p).alias("ap"), F.covar_pop(r, p).alias("rp"))
    spread = F.expr("aa * rr - ar * ar")
    solved = (F.col("fitted") >= LEAST_CONTRACTS) & (spread > _ON_A_LINE * F.col("aa") * F.col("rr"))
    planes = sums.select(
        "contract_type", "fitted", "mean_age", "mean_risk_score", "mean_premium_amount",
        F.when(solved, F.expr("ap * rr - rp * ar") / spread).alias("by_age"), F.when(solved, F.expr("rp * aa - ap * ar") / spread).alias("by_risk"))
    planes = write_table(planes, new_work_dir(rows.sparkSession, "premium_planes"))  # Spark knows the size of a written table
    return rows.join(planes, "contract_type", "left").select(
        "contract_id", "contract_type", "premium_amount", F.coalesce("fitted", F.lit(0)).alias("fitted"),
        F.expr("mean_premium_amount + by_age * (age - mean_age) + by_risk * (risk_score - mean_risk_score)").alias("expected_premium"))
