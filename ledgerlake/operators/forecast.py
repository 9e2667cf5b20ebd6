"""Which clients will stop paying, learned from how clients behaved before earlier dates."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import PAYMENT
from ledgerlake.operators.temporal import LOOKBACK_DAYS

# How many earlier dates the model learns from, and the days between two of them.
PAST_DATES = 6
STEP_DAYS = 30
SPANS = (30, 60, 120)
FEATURES = ["silence", "overdue", "quiet", *(f"paid_{n}" for n in SPANS)]


def payment_habits(valid: DataFrame, dates: Column) -> DataFrame:
    """How each client had been paying by each of ``dates``: one row per client seen by then and date.

    One pass with partial aggregation; each event counts for the few dates after it.
    """
    seen = (valid.select("client_id", "kind", "ts", F.explode(dates).alias("as_of")).where(F.col("ts") <= F.col("as_of"))
            .withColumn("days", (F.unix_seconds("as_of") - F.unix_seconds("ts")) / 86_400))
    paid = F.when(F.col("kind") == PAYMENT, F.col("days"))
    known = seen.groupBy("client_id", "as_of").agg(
        F.min("days").alias("last"), F.max("days").alias("first"), F.min(paid).alias("last_paid"), F.max(paid).alias("first_paid"),
        F.count(paid).alias("payments"), *[F.count(F.when(paid <= n, 1)).alias(f"in_{n}") for n in SPANS])
    # A client that never paid has been silent for all its time and more.
    silence = F.coalesce("last_paid", F.col("first") + max(SPANS))
    pause = (F.col("first_paid") - F.col("last_paid") + LOOKBACK_DAYS) / F.col("payments")
    return known.select("client_id", "as_of", F.log1p(silence).alias("silence"),
                        F.log1p(silence / F.coalesce(pause, F.lit(LOOKBACK_DAYS))).alias("overdue"), F.log1p("last").alias("quiet"),
                        *[F.log1p(f"in_{n}").alias(f"paid_{n}") for n in SPANS])


def non_payer_forecast(valid: DataFrame, as_of: Column, days: int = LOOKBACK_DAYS) -> DataFrame:
    """``client_id`` and the ``probability`` that it makes no payment in the ``days`` after ``as_of``.

    Only events up to ``as_of`` are used.  The model learns from the same figures at
    earlier dates, whose following ``days`` are over by then.  If all clients did alike
    after those dates, or there are none, their share of non-payers (one half) is the answer.
    ``valid`` is read several times, so it should be a written table.
    """
    known = valid.where(F.col("ts") <= as_of).select("client_id", "kind", "ts")
    past = F.array(*[as_of - F.expr(f"INTERVAL {days + k * STEP_DAYS} DAYS") for k in range(PAST_DATES)])
    later = (known.where(F.col("kind") == PAYMENT).select("client_id", "ts", F.explode(past).alias("as_of"))
             .where((F.col("ts") > F.col("as_of")) & (F.col("ts") <= F.col("as_of") + F.expr(f"INTERVAL {days} DAYS")))
             .groupBy("client_id", "as_of").agg(F.lit(0.0).alias("label")))
    gathered = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lessons = gathered.transform(payment_habits(known, past).join(later, ["client_id", "as_of"], "left")
                                 .fillna(1.0, "label")).select("features", "label")
    now = gathered.transform(payment_habits(known, F.array(as_of)))
    share, several = lessons.agg(F.avg("label"), F.min("label") < F.max("label")).first()
    if not several:
        return now.select("client_id", F.lit(0.5 if share is None else float(share)).alias("probability"))
    model = LogisticRegression(regParam=0.002, maxIter=50).fit(lessons)
    return model.transform(now).select("client_id", vector_to_array("probability")[1].alias("probability"))
