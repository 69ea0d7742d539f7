"""Distribution jobs on the melanoma, miraclib, PBMC cohort and the dashboard's selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators import describe as d
from cytolake.plans.common import FREQUENCY_ROWS_SQL, TREATED_PBMC_VALUES_SQL, frequency_rows, treated_pbmc_values
from cytolake.streaming.upsert import store_path
from cytolake.sources.files import write_csv
from cytolake.study import MELANOMA, MIRACLIB, PBMC
from cytolake.operators.cohorts import cohort


def group_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, median, min, max of each population's percentage by response."""
    return d.group_describe(treated_pbmc_values(spark, folder), ["population", "response"])


GROUP_DESCRIBE_SQL = "WITH " + TREATED_PBMC_VALUES_SQL.strip() + """
SELECT population, response, COUNT(*) AS count,
  round_even(AVG(percentage) * 1000, 0) / 1000 AS mean,
  round_even(STDDEV_SAMP(percentage) * 1000, 0) / 1000 AS std,
  round_even(quantile_cont(percentage, 0.5) * 1000, 0) / 1000 AS median,
  round_even(MIN(percentage) * 1000, 0) / 1000 AS min,
  round_even(MAX(percentage) * 1000, 0) / 1000 AS max
FROM cohort_values GROUP BY population, response
"""


def responder_effect_size(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Arm means per population with signed difference and relative change; written as a CSV folder."""
    values = treated_pbmc_values(spark, folder, labelled=False)
    effects = d.effect_size(values)
    write_csv(effects, out or store_path(spark, folder, "exports/effect_sizes"), order_by=["population"], small=True)
    return effects


RESPONDER_EFFECT_SIZE_SQL = "WITH " + FREQUENCY_ROWS_SQL.strip() + """,
m AS (
  SELECT population, AVG(percentage) FILTER (WHERE response = 'no') AS no,
         AVG(percentage) FILTER (WHERE response = 'yes') AS yes
  FROM freq_pct
  WHERE condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC'
    AND response IN ('yes', 'no') AND percentage IS NOT NULL
  GROUP BY population
)
SELECT population, no, yes, round_even((yes - no) * 1000, 0) / 1000 AS absolute_diff,
       CASE WHEN no <> 0 THEN round_even((yes - no) / no * 100 * 100, 0) / 100 END AS percent_change
FROM m
"""


def percentage_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram of each population's percentage, both arms pooled."""
    return d.histogram(treated_pbmc_values(spark, folder), ["population"])


PERCENTAGE_HISTOGRAM_SQL = "WITH " + TREATED_PBMC_VALUES_SQL.strip() + """,
p AS (
  SELECT population, COUNT(*) AS n, MIN(percentage) AS lo, MAX(percentage) AS hi,
         quantile_cont(percentage, 0.25) AS q1, quantile_cont(percentage, 0.75) AS q3
  FROM cohort_values GROUP BY population
),
b AS (
  SELECT *, hi - lo AS rng,
    CASE WHEN hi - lo > 0 THEN CAST(ceil((hi - lo) / least(greatest(2 * (q3 - q1) * pow(n, -1.0 / 3),
         (hi - lo) / (2 * sqrt(n))), (hi - lo) / (log2(n) + 1))) AS INT) ELSE 1 END AS bins
  FROM p
),
g AS (SELECT b.*, k AS bin FROM b, range(1, bins + 1) t(k)),
c AS (
  SELECT v.population,
    CASE WHEN b.rng > 0 THEN least(CAST(floor((v.percentage - b.lo) * b.bins / b.rng) AS INT) + 1, b.bins) ELSE 1 END AS bin,
    COUNT(*) AS cnt
  FROM cohort_values v JOIN b USING (population) GROUP BY ALL
)
SELECT g.population, CAST(g.bin AS INT) AS bin,
  CASE WHEN g.rng > 0 THEN g.lo + (g.bin - 1) * (g.rng / g.bins) ELSE g.lo - 0.5 END AS lower,
  CASE WHEN g.rng > 0 THEN g.lo + g.bin * (g.rng / g.bins) ELSE g.lo + 0.5 END AS upper,
  COALESCE(c.cnt, 0) AS count
FROM g LEFT JOIN c ON g.population = c.population AND g.bin = c.bin
"""


def percentage_kde(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of each population's percentage on a 200-point grid."""
    return d.kde(treated_pbmc_values(spark, folder), ["population"])


PERCENTAGE_KDE_SQL = "WITH " + TREATED_PBMC_VALUES_SQL.strip() + """,
p AS (
  SELECT population, COUNT(*) AS n, STDDEV_SAMP(percentage) AS s, MIN(percentage) AS lo, MAX(percentage) AS hi
  FROM cohort_values GROUP BY population HAVING COUNT(*) >= 2 AND STDDEV_SAMP(percentage) > 0
),
g AS (SELECT p.*, k AS point, lo + (k - 1) * ((hi - lo) / 199) AS x, s * pow(n, -0.2) AS h
      FROM p, range(1, 201) t(k))
SELECT g.population, CAST(g.point AS INT) AS point, g.x,
  SUM(exp(-((g.x - v.percentage) / g.h) * ((g.x - v.percentage) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN cohort_values v USING (population)
GROUP BY g.population, g.point, g.x, g.n, g.h
"""


def qq_normal_points(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q points per population with the fitted straight line."""
    return d.qq_normal(treated_pbmc_values(spark, folder), ["population"])


def responder_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of each population's percentage by response (linear quartiles)."""
    return d.box_stats(treated_pbmc_values(spark, folder), ["population", "response"])


RESPONDER_BOX_STATS_SQL = "WITH " + TREATED_PBMC_VALUES_SQL.strip() + """,
q AS (
  SELECT population, response, COUNT(*) AS n, quantile_cont(percentage, 0.25) AS q1,
         quantile_cont(percentage, 0.5) AS median, quantile_cont(percentage, 0.75) AS q3
  FROM cohort_values GROUP BY population, response
)
SELECT q.population, q.response, q.n, q.q1, q.median, q.q3,
  MIN(v.percentage) FILTER (WHERE v.percentage BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS lower_whisker,
  MAX(v.percentage) FILTER (WHERE v.percentage BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  COUNT(*) FILTER (WHERE NOT v.percentage BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN cohort_values v USING (population, response)
GROUP BY q.population, q.response, q.n, q.q1, q.median, q.q3
"""


def dashboard_values(frequencies: DataFrame) -> DataFrame:
    """PBMC percentages with non-null condition, treatment and response: every dashboard selection at once."""
    return frequencies.where(
        (F.col("sample_type") == PBMC)
        & F.col("condition").isNotNull()
        & F.col("treatment").isNotNull()
        & F.col("response").isNotNull()
        & F.col("percentage").isNotNull()
    )


DASHBOARD_COHORT_BOXES_SQL = "WITH " + FREQUENCY_ROWS_SQL.strip() + """,
dv AS (
  SELECT condition, treatment, population, response, percentage FROM freq_pct
  WHERE sample_type = 'PBMC' AND condition IS NOT NULL AND treatment IS NOT NULL AND response IS NOT NULL
    AND percentage IS NOT NULL
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY condition, treatment, population, response ORDER BY percentage) AS i,
         COUNT(*) OVER (PARTITION BY condition, treatment, population, response) AS n
  FROM dv
),
pos AS (
  SELECT DISTINCT condition, treatment, population, response, n,
    least(n, greatest(1, 0.25 * n + 0.5)) AS p1, least(n, greatest(1, 0.5 * n + 0.5)) AS p2,
    least(n, greatest(1, 0.75 * n + 0.5)) AS p3
  FROM r
),
q AS (
  SELECT pos.condition, pos.treatment, pos.population, pos.response, pos.n,
    MAX(percentage) FILTER (WHERE i = floor(p1)) + (p1 - floor(p1)) * (MAX(percentage) FILTER (WHERE i = ceil(p1))
      - MAX(percentage) FILTER (WHERE i = floor(p1))) AS q1,
    MAX(percentage) FILTER (WHERE i = floor(p2)) + (p2 - floor(p2)) * (MAX(percentage) FILTER (WHERE i = ceil(p2))
      - MAX(percentage) FILTER (WHERE i = floor(p2))) AS median,
    MAX(percentage) FILTER (WHERE i = floor(p3)) + (p3 - floor(p3)) * (MAX(percentage) FILTER (WHERE i = ceil(p3))
      - MAX(percentage) FILTER (WHERE i = floor(p3))) AS q3
  FROM pos JOIN r USING (condition, treatment, population, response)
  GROUP BY pos.condition, pos.treatment, pos.population, pos.response, pos.n, p1, p2, p3
)
SELECT q.condition, q.treatment, q.population, q.response, q.n, q.q1, q.median, q.q3,
  MIN(v.percentage) FILTER (WHERE v.percentage BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS lower_whisker,
  MAX(v.percentage) FILTER (WHERE v.percentage BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  COUNT(*) FILTER (WHERE NOT v.percentage BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN dv v USING (condition, treatment, population, response)
GROUP BY q.condition, q.treatment, q.population, q.response, q.n, q.q1, q.median, q.q3
"""


def dashboard_cohort_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Hazen box numbers for every condition and treatment selection, by population and response."""
    return d.box_stats(dashboard_values(frequency_rows(spark, folder)), ["condition", "treatment", "population", "response"],
                       method="hazen")


def cohort_box_stats(
    spark: SparkSession, folder: str, condition: str = MELANOMA, treatment: str = MIRACLIB
) -> DataFrame:
    """The dashboard's box numbers for one selection; empty when nothing matches."""
    values = dashboard_values(cohort(frequency_rows(spark, folder), {"condition": condition, "treatment": treatment}))
    return d.box_stats(values, ["population", "response"], method="hazen")


def approx_percentile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles per (condition, treatment, sample_type, response, population) in one pass."""
    keys = ["condition", "treatment", "sample_type", "response"]
    values = frequency_rows(spark, folder).where("percentage IS NOT NULL")
    return d.approx_quartiles(values, [*keys, "population"])

