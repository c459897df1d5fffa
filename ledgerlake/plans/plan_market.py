"""What insurance plans offer: where they are sold, what they cover and how that changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import BENEFITS, PLAN_ATTRIBUTES, SERVICE_AREA, read_table

PLAN_KEY = ["BusinessYear", "StateCode", "PlanId"]


def _filled(*names: str) -> Column:
    """None of the columns is NULL or ''."""
    found = F.lit(True)
    for name in names:
        found = found & (F.coalesce(F.col(name), F.lit("")) != "")
    return found


def plan_benefit_coverage_gaps(plans: DataFrame, benefits: DataFrame) -> DataFrame:
    """Plans without any covered benefit in their year and state, with the number of their benefit rows."""
    per_plan = benefits.where(_filled(*PLAN_KEY)).groupBy(*PLAN_KEY).agg(
        F.count("*").alias("benefit_rows"), F.count_if(F.col("IsCovered") == "Covered").alias("covered")
    )
    listed = plans.where(_filled(*PLAN_KEY)).select(*PLAN_KEY).distinct()
    found = listed.join(per_plan, PLAN_KEY, "left").where(F.coalesce("covered", F.lit(0)) == 0)
    return found.select(*PLAN_KEY, F.coalesce("benefit_rows", F.lit(0)).alias("benefit_rows"))


PLAN_BENEFIT_COVERAGE_GAPS_SQL = """
WITH p AS (SELECT DISTINCT BusinessYear, StateCode, PlanId FROM plan_attributes
           WHERE BusinessYear <> '' AND StateCode <> '' AND PlanId <> '')
SELECT p.*, (SELECT count(*) FROM benefits_cost_sharing b WHERE b.BusinessYear = p.BusinessYear
             AND b.StateCode = p.StateCode AND b.PlanId = p.PlanId) AS benefit_rows
FROM p WHERE NOT EXISTS (SELECT 1 FROM benefits_cost_sharing b WHERE b.BusinessYear = p.BusinessYear
             AND b.StateCode = p.StateCode AND b.PlanId = p.PlanId AND b.IsCovered = 'Covered')
"""


def plan_benefit_changes(benefits: DataFrame) -> DataFrame:
    """Benefits that a plan covers in one of two successive years only, at the later year.

    A covered benefit is put down for its own year and, as what was there before, for the next; one
    aggregate then shows where only one of the two is set.
    """
    name = F.lower(F.trim("BenefitName"))
    rows = benefits.where(_filled("PlanId") & F.col("BusinessYear").rlike(r"^[0-9]{4}\z") & (F.trim("BenefitName") != ""))
    rows = rows.select("PlanId", F.col("BusinessYear").cast("int").alias("year"), name.alias("BenefitName"), F.coalesce(F.col("IsCovered") == "Covered", F.lit(False)).alias("covered"))
    both = F.explode(F.array(F.struct(F.col("year").alias("at"), F.lit(1).alias("now")), F.struct((F.col("year") + 1).alias("at"), F.lit(0).alias("now"))))
    spread = lambda df, *keys: df.select(*keys, both.alias("_y")).groupBy(*keys, F.col("_y.at").alias("year")).agg(F.max(F.col("_y.now") == 1).alias("now"), F.max(F.col("_y.now") == 0).alias("before"))
    compared = spread(rows.select("PlanId", "year").distinct(), "PlanId").where("now and before").select("PlanId", "year")
    changed = spread(rows.where("covered").select("PlanId", "year", "BenefitName").distinct(), "PlanId", "BenefitName").where("now <> before")
    return changed.join(compared, ["PlanId", "year"]).select(
        "PlanId", F.lpad(F.col("year").cast("string"), 4, "0").alias("BusinessYear"), "BenefitName", F.when(F.col("now"), "added").otherwise("dropped").alias("change")
    )


PLAN_BENEFIT_CHANGES_SQL = """
WITH b AS (SELECT PlanId, CAST(BusinessYear AS INT) AS y, lower(trim(BenefitName, ' ')) AS n, coalesce(bool_or(IsCovered = 'Covered'), false) AS c
           FROM benefits_cost_sharing WHERE PlanId <> '' AND regexp_full_match(BusinessYear, '[0-9]{4}') AND trim(BenefitName, ' ') <> ''
           GROUP BY 1, 2, 3),
py AS (SELECT DISTINCT PlanId, y FROM b),
pairs AS (SELECT a.PlanId, a.y FROM py a JOIN py e ON e.PlanId = a.PlanId AND e.y = a.y - 1),
names AS (SELECT DISTINCT p.PlanId, p.y, b.n FROM pairs p JOIN b ON b.PlanId = p.PlanId AND b.y IN (p.y, p.y - 1)),
s AS (SELECT names.*, coalesce(l.c, false) AS later, coalesce(e.c, false) AS earlier FROM names
      LEFT JOIN b l ON l.PlanId = names.PlanId AND l.y = names.y AND l.n = names.n
      LEFT JOIN b e ON e.PlanId = names.PlanId AND e.y = names.y - 1 AND e.n = names.n)
SELECT PlanId, lpad(CAST(y AS VARCHAR), 4, '0') AS BusinessYear, n AS BenefitName, CASE WHEN later THEN 'added' ELSE 'dropped' END AS change
FROM s WHERE later <> earlier
"""


def plan_choice_by_county(areas: DataFrame, plans: DataFrame) -> DataFrame:
    """Plans and issuers on offer in each county of the service areas.

    Plans sold in a whole state are counted once for the state and added to each of its counties; only
    those sold in particular counties are counted there, so no plan is copied to every county.
    """
    state, area = ["BusinessYear", "StateCode"], ["BusinessYear", "StateCode", "IssuerId", "ServiceAreaId"]
    counties = areas.where(_filled(*state, "County")).select(*state, "County").distinct()
    offered = plans.where(_filled("PlanId")).select(*area, "PlanId").distinct()
    everywhere = offered.join(areas.where(F.col("CoverEntireState") == "Yes").select(*area).distinct(), area)
    somewhere = offered.join(areas.where(_filled("County")).select(*area, "County").distinct(), area)
    out = counties
    for key, name in (("PlanId", "plans"), ("IssuerId", "issuers")):
        whole = everywhere.where(F.col(key).isNotNull()).select(*state, key).distinct()
        local = somewhere.select(*state, "County", key).distinct().join(whole, [*state, key], "left_anti")
        out = out.join(whole.groupBy(*state).agg(F.count("*").alias("_whole")), state, "left")
        out = out.join(local.groupBy(*state, "County").agg(F.count("*").alias("_local")), [*state, "County"], "left")
        out = out.withColumn(name, F.coalesce("_whole", F.lit(0)) + F.coalesce("_local", F.lit(0))).drop("_whole", "_local")
    return out


PLAN_CHOICE_BY_COUNTY_SQL = """
WITH c AS (SELECT DISTINCT BusinessYear, StateCode, County FROM service_area WHERE BusinessYear <> '' AND StateCode <> '' AND County <> ''),
o AS (SELECT DISTINCT p.BusinessYear, p.StateCode, p.PlanId, p.IssuerId, a.County, a.CoverEntireState = 'Yes' AS whole
      FROM plan_attributes p JOIN service_area a ON a.BusinessYear = p.BusinessYear AND a.StateCode = p.StateCode
       AND a.IssuerId = p.IssuerId AND a.ServiceAreaId = p.ServiceAreaId WHERE p.PlanId <> '')
SELECT c.BusinessYear, c.StateCode, c.County, count(DISTINCT o.PlanId) AS plans, count(DISTINCT o.IssuerId) AS issuers
FROM c LEFT JOIN o ON o.BusinessYear = c.BusinessYear AND o.StateCode = c.StateCode AND (o.whole OR o.County = c.County)
GROUP BY 1, 2, 3
"""


def plan_successors(benefits: DataFrame) -> DataFrame:
    """For each plan that its issuer doesn't offer in the next year any more, the issuer's plan of that year whose
    covered benefits are most similar (shared benefits by benefits of either), for members who must switch.

    Many plans of an issuer cover the same benefits, so plans are compared once for each different set of them.
    """
    issuer = ["StateCode", "IssuerId"]
    name = F.lower(F.trim("BenefitName"))
    rows = benefits.where(_filled(*issuer, "PlanId") & F.col("BusinessYear").rlike(r"^[0-9]{4}\z"))
    covered = F.collect_set(F.when((F.col("IsCovered") == "Covered") & (name != ""), name))
    plans = rows.groupBy("BusinessYear", *issuer, "PlanId").agg(F.sort_array(covered).alias("covered"))
    plans = plans.withColumn("next", F.format_string("%04d", F.col("BusinessYear").cast("int") + 1))

    offered = rows.select(F.col("BusinessYear").alias("next"), *issuer, "PlanId").distinct()
    ended = plans.join(rows.select(F.col("BusinessYear").alias("next")).distinct(), "next", "left_semi").join(offered, ["next", *issuer, "PlanId"], "left_anti")
    choices = plans.groupBy(F.col("BusinessYear").alias("next"), *issuer, F.col("covered").alias("offers")).agg(F.min("PlanId").alias("SuccessorPlanId"))
    shared = F.size(F.array_intersect("covered", "offers"))
    similarity = shared / (F.size("covered") + F.size("offers") - shared)
    best = (
        ended.select("next", *issuer, "covered").distinct().join(choices, ["next", *issuer]).where(F.arrays_overlap("covered", "offers"))
        .groupBy("next", *issuer, "covered").agg(F.min(F.struct((-similarity).alias("order"), "SuccessorPlanId")).alias("best"))
    )
    return ended.join(best, ["next", *issuer, "covered"], "left").select(
        "BusinessYear", *issuer, "PlanId", "best.SuccessorPlanId", F.coalesce(-F.col("best.order"), F.lit(0.0)).alias("similarity")
    )


PLAN_SUCCESSORS_SQL = """
WITH p AS (
  SELECT BusinessYear, try_cast(BusinessYear AS INT) AS y, StateCode, IssuerId, PlanId,
         coalesce(list(DISTINCT lower(trim(BenefitName))) FILTER (IsCovered = 'Covered' AND trim(BenefitName) <> ''), []) AS s
  FROM benefits_cost_sharing
  WHERE regexp_full_match(BusinessYear, '[0-9]{4}') AND StateCode <> '' AND IssuerId <> '' AND PlanId <> '' GROUP BY ALL),
pairs AS (
  SELECT a.BusinessYear, a.StateCode, a.IssuerId, a.PlanId, b.PlanId AS other, len(list_intersect(a.s, b.s)) AS n, len(a.s) + len(b.s) AS total
  FROM p a LEFT JOIN p b ON b.y = a.y + 1 AND b.StateCode = a.StateCode AND b.IssuerId = a.IssuerId
  WHERE a.y + 1 IN (SELECT y FROM p)
    AND NOT EXISTS (SELECT 1 FROM p c WHERE c.y = a.y + 1 AND c.StateCode = a.StateCode AND c.IssuerId = a.IssuerId AND c.PlanId = a.PlanId))
SELECT BusinessYear, StateCode, IssuerId, PlanId, CASE WHEN n > 0 THEN other END AS SuccessorPlanId,
       CASE WHEN n > 0 THEN n / (total - n) ELSE 0 END AS similarity
FROM pairs QUALIFY row_number() OVER (PARTITION BY BusinessYear, StateCode, IssuerId, PlanId
                                      ORDER BY CASE WHEN n > 0 THEN n / (total - n) ELSE 0 END DESC, other) = 1
"""


def run_plan_benefit_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_benefit_coverage_gaps(read_table(spark, base_dir, PLAN_ATTRIBUTES), read_table(spark, base_dir, BENEFITS))


def run_plan_benefit_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_benefit_changes(read_table(spark, base_dir, BENEFITS))


def run_plan_choice_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_choice_by_county(read_table(spark, base_dir, SERVICE_AREA), read_table(spark, base_dir, PLAN_ATTRIBUTES))


def run_plan_successors(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_successors(read_table(spark, base_dir, BENEFITS))
