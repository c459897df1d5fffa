"""Reports over the loaded marketplace collections: service areas, benefits and insurance.

Each report is a function of the collection DataFrames it reads, plus a ``run_*`` job that
reads those collections from a folder. Group keys are compared as exact text (case, spaces
and ``''`` matter) and NULL keys are left out. Every grouped report is one aggregate with
map-side partial aggregation; distinct counts use Spark's two-level distinct aggregation,
so no group is ever gathered into a single task.

The ``*_SQL`` constants state the same results in plain SQL over tables named after the
collections; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.aggregates import count_by, count_where, non_null_keys, rate_by, to_series, top_groups
from ledgerlake.operators.ranking import top_k_with_ties
from ledgerlake.operators.sets import compare_copies
from ledgerlake.session import work_folder
from ledgerlake.sources.collections import write_collection
from ledgerlake.sources.tables import BENEFITS, INSURANCE, SERVICE_AREA, SERVICE_AREA_RELOAD, read_table

# Text of a base-10 integer, and of a plain decimal number (optional sign, no exponent).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_smoker(smoker: Column | None = None) -> Column:
    """A smoker row: ``smoker`` is exactly 'yes' ('Yes', '' and NULL are not)."""
    return F.coalesce((smoker if smoker is not None else F.col("smoker")) == F.lit("yes"), F.lit(False))


def read_decimal(col: Column) -> Column:
    """The number in ``col`` when it is plain decimal text, else NULL."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def read_integer(col: Column) -> Column:
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("int"))


# --- service area -------------------------------------------------------------------


def service_areas_by_state(service_area: DataFrame) -> DataFrame:
    """Per state, rows carrying a service area name, a source name and a business year."""
    return count_by(service_area, ["StateCode"], ["ServiceAreaName", "SourceName", "BusinessYear"])


SERVICE_AREAS_BY_STATE_SQL = """
SELECT StateCode, count(ServiceAreaName) AS ServiceAreaName, count(SourceName) AS SourceName,
       count(BusinessYear) AS BusinessYear
FROM service_area WHERE StateCode IS NOT NULL GROUP BY StateCode
"""


def counties_by_source(service_area: DataFrame) -> DataFrame:
    """Per source name, rows carrying a county ('' counts)."""
    return count_by(service_area, ["SourceName"], ["County"])


COUNTIES_BY_SOURCE_SQL = """
SELECT SourceName, count(County) AS County FROM service_area
WHERE SourceName IS NOT NULL GROUP BY SourceName
"""


def service_area_chart_series(service_area: DataFrame) -> DataFrame:
    """Long-form chart data: one (state, counted column, count) row, in chart order."""
    wide = service_areas_by_state(service_area)
    long = to_series(wide, "StateCode", ["ServiceAreaName", "SourceName", "BusinessYear"])
    return long.orderBy("StateCode", "series")


SERVICE_AREA_CHART_SERIES_SQL = """
SELECT StateCode, series, value FROM (
  SELECT StateCode, 'ServiceAreaName' AS series, count(ServiceAreaName) AS value FROM service_area
  WHERE StateCode IS NOT NULL GROUP BY StateCode
  UNION ALL
  SELECT StateCode, 'SourceName', count(SourceName) FROM service_area
  WHERE StateCode IS NOT NULL GROUP BY StateCode
  UNION ALL
  SELECT StateCode, 'BusinessYear', count(BusinessYear) FROM service_area
  WHERE StateCode IS NOT NULL GROUP BY StateCode)
ORDER BY StateCode, series
"""


def _distinct_named(col: str) -> Column:
    """Distinct non-NULL, non-empty values of ``col``."""
    return F.count_distinct(F.when(F.col(col) != F.lit(""), F.col(col)))


def counties_per_state(service_area: DataFrame) -> DataFrame:
    """Per state, distinct counties named ('' and NULL ignored); 0 when none."""
    return non_null_keys(service_area, ["StateCode"]).groupBy("StateCode").agg(_distinct_named("County").alias("counties"))


COUNTIES_PER_STATE_SQL = """
SELECT StateCode, count(DISTINCT CASE WHEN County <> '' THEN County END) AS counties
FROM service_area WHERE StateCode IS NOT NULL GROUP BY StateCode
"""


def service_area_zip_counts(service_area: DataFrame) -> DataFrame:
    """Per state, distinct ZIP codes named in the comma-separated ``ZipCodes`` lists.

    The lists are exploded per row and made distinct per (state, code) with map-side
    partial aggregation before the count, so long lists never meet in one task.
    """
    codes = (
        non_null_keys(service_area, ["StateCode"])
        .select("StateCode", F.explode(F.split(F.col("ZipCodes"), ",")).alias("zip"))
        .select("StateCode", F.trim(F.col("zip")).alias("zip"))
        .where(F.col("zip") != "")
    )
    return codes.groupBy("StateCode").agg(F.count_distinct("zip").alias("zip_codes"))


SERVICE_AREA_ZIP_COUNTS_SQL = """
SELECT StateCode, count(DISTINCT z) AS zip_codes FROM (
  SELECT StateCode, trim(unnest(string_split(ZipCodes, ',')), ' ') AS z
  FROM service_area WHERE StateCode IS NOT NULL AND ZipCodes IS NOT NULL)
WHERE z <> '' GROUP BY StateCode
"""


# --- benefits -----------------------------------------------------------------------


def benefits_by_state(benefits: DataFrame) -> DataFrame:
    """Per state, benefit rows carrying a benefit name (rows, not distinct plans)."""
    return count_by(benefits, ["StateCode"], ["BenefitName"])


BENEFITS_BY_STATE_SQL = """
SELECT StateCode, count(BenefitName) AS BenefitName FROM benefits_cost_sharing
WHERE StateCode IS NOT NULL GROUP BY StateCode
"""


def benefit_plans_by_state(benefits: DataFrame) -> DataFrame:
    """Per state, distinct benefit plans (PlanId, '' and NULL ignored); 0 when none."""
    return non_null_keys(benefits, ["StateCode"]).groupBy("StateCode").agg(_distinct_named("PlanId").alias("plans"))


BENEFIT_PLANS_BY_STATE_SQL = """
SELECT StateCode, count(DISTINCT CASE WHEN PlanId <> '' THEN PlanId END) AS plans
FROM benefits_cost_sharing WHERE StateCode IS NOT NULL GROUP BY StateCode
"""


def benefit_coverage_rate_by_state(benefits: DataFrame) -> DataFrame:
    """Per state, rows, rows whose IsCovered is exactly 'Covered', and their share."""
    covered = F.coalesce(F.col("IsCovered") == F.lit("Covered"), F.lit(False))
    out = rate_by(benefits, ["StateCode"], covered, with_counts=True)
    return out.select("StateCode", "rows", F.col("hits").alias("covered"), F.col("rate").alias("coverage_rate"))


BENEFIT_COVERAGE_RATE_BY_STATE_SQL = """
SELECT StateCode, count(*) AS rows, count(*) FILTER (WHERE IsCovered = 'Covered') AS covered,
       (count(*) FILTER (WHERE IsCovered = 'Covered'))::DOUBLE / count(*) AS coverage_rate
FROM benefits_cost_sharing WHERE StateCode IS NOT NULL GROUP BY StateCode
"""


def plans_per_issuer_top(benefits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` issuers with the most distinct plans, ties at the cut kept."""
    per_issuer = (
        non_null_keys(benefits, ["IssuerId"]).groupBy("IssuerId").agg(_distinct_named("PlanId").alias("plans"))
    )
    return top_k_with_ties(per_issuer, [], "plans", k, "issuer_rank")


PLANS_PER_ISSUER_TOP_SQL = """
SELECT IssuerId, plans, issuer_rank FROM (
  SELECT IssuerId, plans, CAST(rank() OVER (ORDER BY plans DESC) AS INTEGER) AS issuer_rank FROM (
    SELECT IssuerId, count(DISTINCT CASE WHEN PlanId <> '' THEN PlanId END) AS plans
    FROM benefits_cost_sharing WHERE IssuerId IS NOT NULL GROUP BY IssuerId))
WHERE issuer_rank <= 10
"""


def benefit_issuers_without_service_area(benefits: DataFrame, service_area: DataFrame) -> DataFrame:
    """(issuer, state, year) combinations with benefit rows but no service-area row.

    Both sides are aggregated to their distinct combinations before the anti-join, so the
    join moves one row per combination, not per benefit row.
    """
    keys = ["IssuerId", "StateCode", "BusinessYear"]
    benefit_combos = non_null_keys(benefits, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("benefit_rows"))
    area_combos = non_null_keys(service_area, keys).select(*keys).distinct()
    return benefit_combos.join(area_combos, keys, "left_anti")


BENEFIT_ISSUERS_WITHOUT_SERVICE_AREA_SQL = """
SELECT b.IssuerId, b.StateCode, b.BusinessYear, count(*) AS benefit_rows
FROM benefits_cost_sharing b
WHERE b.IssuerId IS NOT NULL AND b.StateCode IS NOT NULL AND b.BusinessYear IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM service_area s WHERE s.IssuerId = b.IssuerId
                  AND s.StateCode = b.StateCode AND s.BusinessYear = b.BusinessYear)
GROUP BY b.IssuerId, b.StateCode, b.BusinessYear
"""


# --- insurance ----------------------------------------------------------------------


def smoker_rate_by_region(insurance: DataFrame) -> DataFrame:
    """Per region, the share of rows whose smoker is exactly 'yes' (0.0 without smokers)."""
    return rate_by(insurance, ["region"], is_smoker()).withColumnRenamed("rate", "smoker_rate")


SMOKER_RATE_BY_REGION_SQL = """
SELECT region, (count(*) FILTER (WHERE smoker = 'yes'))::DOUBLE / count(*) AS smoker_rate
FROM insurance WHERE region IS NOT NULL GROUP BY region
"""


def rows_by_region(insurance: DataFrame) -> DataFrame:
    """Per region, all rows and smoker rows: the two counts behind the smoking-rate chart."""
    out = rate_by(insurance, ["region"], is_smoker(), with_counts=True)
    return out.select("region", "rows", F.col("hits").alias("smokers"))


ROWS_BY_REGION_SQL = """
SELECT region, count(*) AS rows, count(*) FILTER (WHERE smoker = 'yes') AS smokers
FROM insurance WHERE region IS NOT NULL GROUP BY region
"""


def smoker_ratio_aligned(insurance: DataFrame) -> DataFrame:
    """Smokers over all rows per region, NULL where a region has no smoker row.

    Both counts come from one aggregate, which aligns them on region exactly as a full
    match of two separate counts would, without a second scan or a join.
    """
    counts = rows_by_region(insurance)
    return counts.select(
        "region", F.when(F.col("smokers") > 0, F.col("smokers") / F.col("rows")).alias("ratio")
    )


SMOKER_RATIO_ALIGNED_SQL = """
SELECT a.region, s.n::DOUBLE / a.n AS ratio
FROM (SELECT region, count(*) AS n FROM insurance WHERE region IS NOT NULL GROUP BY region) a
FULL JOIN (SELECT region, count(*) AS n FROM insurance WHERE smoker = 'yes' AND region IS NOT NULL
           GROUP BY region) s ON a.region = s.region
"""


def smoker_rate_by_region_and_sex(insurance: DataFrame) -> DataFrame:
    out = rate_by(insurance, ["region", "sex"], is_smoker(), with_counts=True)
    return out.select("region", "sex", "rows", F.col("hits").alias("smokers"), F.col("rate").alias("smoker_rate"))


SMOKER_RATE_BY_REGION_AND_SEX_SQL = """
SELECT region, sex, count(*) AS rows, count(*) FILTER (WHERE smoker = 'yes') AS smokers,
       (count(*) FILTER (WHERE smoker = 'yes'))::DOUBLE / count(*) AS smoker_rate
FROM insurance WHERE region IS NOT NULL AND sex IS NOT NULL GROUP BY region, sex
"""


def top_smoker_region(insurance: DataFrame) -> DataFrame:
    """The region(s) with the highest smoking rate; every tie for first is returned."""
    return top_groups(smoker_rate_by_region(insurance), "smoker_rate")


TOP_SMOKER_REGION_SQL = """
WITH r AS (SELECT region, (count(*) FILTER (WHERE smoker = 'yes'))::DOUBLE / count(*) AS smoker_rate
           FROM insurance WHERE region IS NOT NULL GROUP BY region)
SELECT region, smoker_rate FROM r WHERE smoker_rate = (SELECT max(smoker_rate) FROM r)
"""


def is_smoking_mother() -> Column:
    """sex exactly 'female', children plain digits with a value above 0, smoker exactly 'yes'."""
    children = F.col("children")
    has_children = children.rlike(r"^[0-9]+\z") & children.rlike(r"[1-9]")
    return F.coalesce((F.col("sex") == F.lit("female")) & has_children, F.lit(False)) & is_smoker()


def smoking_mothers(insurance: DataFrame) -> DataFrame:
    """One row: the number of insured mothers who smoke."""
    return count_where(insurance, is_smoking_mother(), "smoking_mothers")


SMOKING_MOTHERS_SQL = """
SELECT count(*) FILTER (WHERE sex = 'female' AND regexp_full_match(children, '[0-9]+')
                          AND regexp_matches(children, '[1-9]') AND smoker = 'yes') AS smoking_mothers
FROM insurance
"""


def insurance_charges_by_smoker_region(insurance: DataFrame) -> DataFrame:
    """Per (region, smoker) value, rows and the mean, least and greatest readable charges."""
    charges = read_decimal(F.col("charges"))
    return (
        non_null_keys(insurance, ["region", "smoker"])
        .withColumn("_charges", charges)
        .groupBy("region", "smoker")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("_charges").alias("mean_charges"),
            F.min("_charges").alias("min_charges"),
            F.max("_charges").alias("max_charges"),
        )
    )


INSURANCE_CHARGES_BY_SMOKER_REGION_SQL = """
SELECT region, smoker, count(*) AS rows, avg(c) AS mean_charges, min(c) AS min_charges,
       max(c) AS max_charges
FROM (SELECT region, smoker, CASE WHEN regexp_full_match(charges, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                                  THEN TRY_CAST(charges AS DOUBLE) END AS c
      FROM insurance WHERE region IS NOT NULL AND smoker IS NOT NULL)
GROUP BY region, smoker
"""

# Typed insurance columns, in output order, with how each is read.
INSURANCE_TYPED_COLUMNS = [
    ("age", "int"),
    ("sex", "text"),
    ("bmi", "double"),
    ("children", "int"),
    ("smoker", "text"),
    ("region", "text"),
    ("charges", "double"),
]


def conform_insurance_types(insurance: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed insurance rows, and the rows set aside with their first unreadable column.

    NULL and '' read as NULL; any other text that is not a base-10 integer (age, children)
    or a plain decimal number (bmi, charges) sets the row aside. Text columns are kept as
    they are.
    """
    typed, problems = [], []
    for name, kind in INSURANCE_TYPED_COLUMNS:
        raw = F.col(name)
        if kind == "text":
            typed.append(raw.alias(name))
            continue
        value = read_integer(raw) if kind == "int" else read_decimal(raw)
        typed.append(value.alias(name))
        unreadable = raw.isNotNull() & (raw != F.lit("")) & value.isNull()
        problems.append((unreadable, name))
    first_bad = F.lit(None).cast("string")
    for unreadable, name in reversed(problems):
        first_bad = F.when(unreadable, F.lit(name)).otherwise(first_bad)
    staged = insurance.withColumn("_bad_column", first_bad)
    good = staged.where(F.col("_bad_column").isNull()).select(*typed)
    set_aside = staged.where(F.col("_bad_column").isNotNull()).select(
        *[F.col(n) for n, _ in INSURANCE_TYPED_COLUMNS], F.col("_bad_column").alias("bad_column")
    )
    return good, set_aside


# Cost-sharing columns of the benefits collection, with what an amount looks like.
NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
BENEFIT_COSTS = {
    "CopayInnTier1": rf"\${NUMBER}", "CoinsInnTier1": f"{NUMBER}%", "CopayOutofNet": rf"\${NUMBER}", "CoinsOutofNet": f"{NUMBER}%",
}


def conform_benefit_costs(benefits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Benefit rows with dollars and percentages as numbers, and the rows set aside with an unreadable column.

    'No Charge' is 0; 'Not Applicable', '' and NULL are NULL. Each amount comes with whether it is
    owed only after the deductible.
    """
    typed, bad = [], F.lit(None).cast("string")
    for name, amount in BENEFIT_COSTS.items():
        text = F.col(name)
        free, owed = text.rlike(r"^No Charge( [\s\S]*)?\z"), text.rlike(rf"^{amount}( [\s\S]*)?\z")
        value = F.when(free, 0.0).when(owed, F.regexp_extract(text, amount, 1).try_cast("double"))
        typed += [value.alias(name), F.when(value.isNotNull(), text.endswith(" after deductible")).alias(f"{name}AfterDeductible")]
        bad = F.coalesce(bad, F.when(value.isNull() & text.isNotNull() & ~text.isin("", "Not Applicable"), name))
    limit = F.col("LimitQty")
    quantity = F.when(limit.rlike(rf"^{NUMBER}\z"), limit.try_cast("double"))
    bad = F.coalesce(bad, F.when(quantity.isNull() & (limit != ""), "LimitQty"))
    good = benefits.where(bad.isNull()).select("BusinessYear", "StateCode", "PlanId", "BenefitName", *typed, quantity.alias("LimitQty"), "LimitUnit")
    return good, benefits.withColumn("bad_column", bad).where("bad_column is not null")


_COSTS_SQL = ", ".join(
    f"""CASE WHEN starts_with({c}, 'No Charge') THEN 0.0 ELSE try_cast(replace(replace(split_part({c}, ' ', 1), '$', ''), '%', '') AS DOUBLE) END AS {c},
    CASE WHEN {c} NOT IN ('', 'Not Applicable') THEN {c} LIKE '% after deductible' END AS {c}AfterDeductible"""
    for c in BENEFIT_COSTS
)
CONFORM_BENEFIT_COSTS_SQL = f"""
SELECT BusinessYear, StateCode, PlanId, BenefitName, {_COSTS_SQL}, try_cast(LimitQty AS DOUBLE) AS LimitQty, LimitUnit
FROM benefits_cost_sharing
"""


CONFORM_INSURANCE_TYPES_SQL = """
SELECT CASE WHEN age <> '' THEN TRY_CAST(age AS INTEGER) END AS age, sex,
       CASE WHEN bmi <> '' THEN TRY_CAST(bmi AS DOUBLE) END AS bmi,
       CASE WHEN children <> '' THEN TRY_CAST(children AS INTEGER) END AS children,
       smoker, region, CASE WHEN charges <> '' THEN TRY_CAST(charges AS DOUBLE) END AS charges
FROM insurance
WHERE (age IS NULL OR age = '' OR regexp_full_match(age, '[+-]?[0-9]+'))
  AND (children IS NULL OR children = '' OR regexp_full_match(children, '[+-]?[0-9]+'))
  AND (bmi IS NULL OR bmi = '' OR regexp_full_match(bmi, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
  AND (charges IS NULL OR charges = '' OR regexp_full_match(charges, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
"""


# --- jobs over a folder of collections ----------------------------------------------


def run_service_areas_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_areas_by_state(read_table(spark, base_dir, SERVICE_AREA))


def run_counties_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return counties_by_source(read_table(spark, base_dir, SERVICE_AREA))


def run_service_area_chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_area_chart_series(read_table(spark, base_dir, SERVICE_AREA))


def run_counties_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return counties_per_state(read_table(spark, base_dir, SERVICE_AREA))


def run_service_area_zip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_area_zip_counts(read_table(spark, base_dir, SERVICE_AREA))


def run_benefits_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return benefits_by_state(read_table(spark, base_dir, BENEFITS))


def run_benefit_plans_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return benefit_plans_by_state(read_table(spark, base_dir, BENEFITS))


def run_benefit_coverage_rate_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return benefit_coverage_rate_by_state(read_table(spark, base_dir, BENEFITS))


def run_plans_per_issuer_top(spark: SparkSession, base_dir: str) -> DataFrame:
    return plans_per_issuer_top(read_table(spark, base_dir, BENEFITS))


def run_benefit_issuers_without_service_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return benefit_issuers_without_service_area(
        read_table(spark, base_dir, BENEFITS), read_table(spark, base_dir, SERVICE_AREA)
    )


def run_smoker_rate_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return smoker_rate_by_region(read_table(spark, base_dir, INSURANCE))


def run_rows_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return rows_by_region(read_table(spark, base_dir, INSURANCE))


def run_smoker_ratio_aligned(spark: SparkSession, base_dir: str) -> DataFrame:
    return smoker_ratio_aligned(read_table(spark, base_dir, INSURANCE))


def run_smoker_rate_by_region_and_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    return smoker_rate_by_region_and_sex(read_table(spark, base_dir, INSURANCE))


def run_top_smoker_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_smoker_region(read_table(spark, base_dir, INSURANCE))


def run_smoking_mothers(spark: SparkSession, base_dir: str) -> DataFrame:
    return smoking_mothers(read_table(spark, base_dir, INSURANCE))


def run_insurance_charges_by_smoker_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return insurance_charges_by_smoker_region(read_table(spark, base_dir, INSURANCE))


def run_conform_insurance_types(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Type the insurance collection; set-aside rows are written to ``insurance_rejects``."""
    good, set_aside = conform_insurance_types(read_table(spark, base_dir, INSURANCE))
    store = store or work_folder(spark, "conform_insurance_types", fresh=True)
    write_collection(set_aside, store, "insurance_rejects", load_id="conform")
    return good


def run_conform_benefit_costs(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Type the benefits' cost sharing; set-aside rows are written to ``benefit_cost_rejects``."""
    good, set_aside = conform_benefit_costs(read_table(spark, base_dir, BENEFITS))
    write_collection(set_aside, store or work_folder(spark, "conform_benefit_costs", fresh=True), "benefit_cost_rejects", load_id="conform")
    return good


def run_compare_service_area_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that came, went or changed between two loads of the service areas."""
    return compare_copies(read_table(spark, base_dir, SERVICE_AREA), read_table(spark, base_dir, SERVICE_AREA_RELOAD))


COMPARE_SERVICE_AREA_LOADS_SQL = """
SELECT * EXCLUDE (n), count(*) FILTER (n = 0) AS copies_before, count(*) FILTER (n = 1) AS copies_now
FROM (SELECT *, 0 AS n FROM service_area UNION ALL BY NAME SELECT *, 1 AS n FROM service_area_reload)
GROUP BY ALL HAVING copies_before <> copies_now
"""
