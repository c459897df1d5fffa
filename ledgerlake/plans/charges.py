"""Expected medical charges, learned from the insurance collection.

A least-squares fit needs no more of its rows than sums of products, so one aggregate over the table is
enough. The sums are kept by fold. What a fold's rows are told comes from the total without that fold's
own share, so no row is predicted by a fit that it took part in. Equal rows are in one fold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.marketplace import read_decimal
from ledgerlake.sources.tables import INSURANCE, read_table

COLUMNS = ["age", "sex", "bmi", "children", "smoker", "region"]
CHARGES_TEXT = r"^[0-9]+(\.[0-9]+)?\z"
REGIONS = ["southeast", "southwest", "northwest"]


def features(df: DataFrame) -> list[Column]:
    """What charges may depend on, each about 1 in size. Numbers outside what people can have are brought to
    its border; an unreadable one counts as 0, with a column that says so."""

    def number(name: str, most: float) -> tuple[Column, Column]:
        value = read_decimal(F.trim(name))
        return F.coalesce(F.least(F.greatest(value, F.lit(0.0)), F.lit(most)) / most, F.lit(0.0)), value.isNull().cast("double")

    def is_text(name: str, value: str) -> Column:
        return F.coalesce((F.lower(F.trim(name)) == value).cast("double"), F.lit(0.0))

    (age, no_age), (bmi, no_bmi), (children, no_children) = number("age", 120), number("bmi", 100), number("children", 20)
    smoker, obese = is_text("smoker", "yes"), (bmi > 0.3).cast("double")
    known = is_text("smoker", "no") + smoker
    return [
        F.lit(1.0), age, age * age, bmi, obese, children, no_age, no_bmi, no_children, known, smoker, smoker * bmi, smoker * obese, smoker * age,
        is_text("sex", "female"), *[is_text("region", r) for r in REGIONS],
    ]


def predict_charges(insurance: DataFrame, folds: int = 5) -> DataFrame:
    """Rows with readable ``charges``, and the ``predicted_charges`` of a person like that.

    The other columns stay as they are. With fewer rows than features, predictions lean towards 0.
    """
    readable = insurance.where(F.col("charges").rlike(CHARGES_TEXT)).select(*COLUMNS, "charges")
    x = features(readable)
    n = len(x)
    fold = F.pmod(F.xxhash64(*readable.columns), F.lit(folds))
    rows = readable.select("*", fold.alias("fold"), F.array(*x).alias("x"), F.col("charges").cast("double").alias("y"))
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]
    sums = rows.groupBy("fold").agg(F.array(*products, *[F.sum(F.col("x")[i] * F.col("y")) for i in range(n)]).alias("sums")).collect()
    total = np.sum([r["sums"] for r in sums], axis=0) if sums else np.zeros(len(pairs) + n)

    def fitted(own: list[float]) -> list[float]:
        rest, matrix = total - own, np.zeros((n, n))
        for (i, j), product in zip(pairs, rest):
            matrix[i, j] = matrix[j, i] = product
        # A little weight on small coefficients gives every table a unique answer.
        return np.linalg.solve(matrix + 1e-3 * np.eye(n), rest[len(pairs) :]).tolist()

    fits = {r["fold"]: fitted(r["sums"]) for r in sums}
    weights = F.array(*[F.array(*map(F.lit, fits.get(i, [0.0] * n))) for i in range(folds)])[F.col("fold").cast("int")]
    predicted = F.aggregate(F.zip_with("x", weights, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return rows.select(*COLUMNS, F.col("y").alias("charges"), predicted.alias("predicted_charges"))


def run_predict_insurance_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    return predict_charges(read_table(spark, base_dir, INSURANCE))
