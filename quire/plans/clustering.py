"""Jobs that orient, impute and standardise traits, then segment each study with k-means."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import cluster as K
from quire.operators import traits as T
from quire.operators.answers import code_of
from quire.operators.store import materialize
from quire.plans import sqltext as _q
from quire.plans.data import StudyData

# Profile of a segment: answer rates and raw trait means of the delivered survey.
PROFILE_RATES = [
    K.Rate("positive_pct", "vote_choice", "4"),
    K.Rate("satisfied_pct", "satisfaction", "1", ("1", "2", "3", "4", "97")),
    K.Rate("protest_pct", "protest", "1"),
]
PROFILE_MEANS = ["political_interest", "news_days", "pro_equality", "warming_serious", "democracy_discontent"]


def rate_codes(prefix: str = "") -> list[Column]:
    """The answers behind the profile's rates, as codes."""
    return [code_of(r.variable).alias(prefix + r.variable) for r in PROFILE_RATES]


class TraitData:
    """Oriented, imputed and standardised traits of one folder's current rows.

    ``keep`` names further columns of the current rows that all three carry.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: list[Column] = ()):
        self.d = StudyData(spark, folder)
        self.keep = list(keep)
        self.names = [t.name for t in self.d.roles.traits]

    @cached_property
    def oriented(self) -> DataFrame:
        return T.orient_scales(self.d.current, list(self.d.roles.traits), self.d.layout, self.keep)

    @cached_property
    def written(self) -> DataFrame:
        """The oriented traits, written for steps that read them several times."""
        return materialize(self.oriented, "traits")

    @cached_property
    def imputed(self) -> DataFrame:
        return T.impute_median(self.written, self.names)

    @cached_property
    def standardized(self) -> DataFrame:
        return materialize(T.standardize(self.imputed, self.names), "standardized")

    @cached_property
    def points(self) -> DataFrame:
        return K.points(self.standardized, self.names)

    def profile_rows(self, labels: DataFrame) -> DataFrame:
        """Members with the rate variables as codes, kept with the prefix ``rate_``, and the raw traits."""
        rows = self.written.withColumnsRenamed({"rate_" + r.variable: r.variable for r in PROFILE_RATES})
        return labels.join(rows.drop("study_id"), "submission_id")


def orient_scales(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current row with every oriented trait (higher = more of the trait)."""
    return TraitData(spark, folder).oriented


def trait_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per study and trait: count, missing, mean, population SD and range before imputation."""
    t = TraitData(spark, folder)
    return T.trait_statistics(t.oriented, t.names)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Oriented traits with NULLs filled by the exact study median."""
    return TraitData(spark, folder).imputed


def approx_trait_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-study medians of every trait from bounded sketches."""
    t = TraitData(spark, folder)
    return T.approx_medians(t.oriented, t.names)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed traits z-scored within each study (population SD)."""
    return TraitData(spark, folder).standardized


class Segmentation:
    """k-means for k = 2..6 per study with validity scores, computed once."""

    def __init__(self, spark: SparkSession, folder: str, spec: K.KMeansSpec = K.KMeansSpec(),
                 max_anchors: int = 2000):
        self.t = TraitData(spark, folder, rate_codes("rate_"))
        self.spec = spec
        self.max_anchors = max_anchors

    @cached_property
    def fitted(self):
        assignments, solutions = K.kmeans(self.t.points, len(self.t.names), self.spec)
        return materialize(assignments, "kmeans-labels"), solutions

    @property
    def assignments(self) -> DataFrame:
        return self.fitted[0]

    @cached_property
    def validity(self) -> DataFrame:
        d = len(self.t.names)
        # The solution's k is a grouping key here; the scores name their own
        # cluster count "k", so the key travels as "solution".
        pts = (self.t.points.join(self.assignments, ["study_id", "submission_id"])
               .withColumnRenamed("k", "solution"))
        by = ["study_id", "solution"]
        ch = K.calinski_harabasz(pts, d, by)
        sil = K.silhouette(pts, d, by, max_anchors=self.max_anchors)
        both = ch.select(*by, "calinski_harabasz").join(
            sil.select(*by, "n", "n_anchors", "silhouette"), by)
        return materialize(both.withColumnRenamed("solution", "k"), "validity")

    @cached_property
    def best_k(self) -> DataFrame:
        return K.select_best_k(self.validity)

    def labels_at(self, ks: DataFrame) -> DataFrame:
        return self.assignments.join(ks.select("study_id", "k"), ["study_id", "k"])


def kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every current row for each k = 2..6, best of the seeded restarts."""
    return Segmentation(spark, folder).assignments


def kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Per study and k: inertia of the kept restart, silhouette and variance ratio."""
    s = Segmentation(spark, folder)
    return s.validity.join(s.fitted[1].select("study_id", "k", "restart", "inertia"), ["study_id", "k"])


def cluster_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Validity table per study: k, silhouette (3 dp) and variance ratio for each k."""
    from quire.functions.codes import round_half_even
    v = Segmentation(spark, folder).validity
    return v.select("study_id", "k", round_half_even(F.col("silhouette"), 3).alias("silhouette"),
                    "calinski_harabasz", "n", "n_anchors")


def select_best_k(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster count with the highest rounded silhouette per study."""
    return Segmentation(spark, folder).best_k.select("study_id", "k", "silhouette", "calinski_harabasz", "n_anchors")


def attach_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Best-k cluster labels joined back to the raw answers and oriented traits.

    Trait columns carry a ``trait_`` prefix, since a trait may share its name
    with an answer column.
    """
    s = Segmentation(spark, folder)
    labels = s.labels_at(s.best_k)
    cur = s.t.d.current
    traits = s.t.written.select("submission_id", *[F.col(n).alias("trait_" + n) for n in s.t.names])
    return labels.join(cur.drop("study_id"), "submission_id").join(traits, "submission_id")


def three_clusters(spark: SparkSession, folder: str) -> Segmentation:
    """The three-cluster solution of each study only."""
    return Segmentation(spark, folder, K.KMeansSpec(ks=(3,)))


def kmeans_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, answer rates and raw trait means of the three k-means clusters of each study."""
    s = three_clusters(spark, folder)
    return K.cluster_profile(s.t.profile_rows(s.assignments), PROFILE_RATES, PROFILE_MEANS)


def kmeans_standardized_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean standardised traits of the three k-means clusters of each study."""
    s = three_clusters(spark, folder)
    rows = s.assignments.join(s.t.standardized.drop("study_id"), "submission_id")
    return K.standardized_profile(rows, s.t.names)


# Age-group segmentation: a fixed clustering (ages 1-3, 4-5, rest) that the
# validity scores and profiles can be checked against without k-means.

def age_groups() -> Column:
    """Cluster 1 for age bands 1-3, 2 for bands 4-5, 3 otherwise (NULL included)."""
    band = code_of("age_band")
    return (F.when(band.isin("1", "2", "3"), F.lit(1))
            .when(band.isin("4", "5"), F.lit(2)).otherwise(F.lit(3)).cast("int"))


def _age_traits(spark: SparkSession, folder: str) -> TraitData:
    """Traits with the age group of the same row as ``cluster``."""
    return TraitData(spark, folder, [age_groups().alias("cluster")])


def _age_points(t: TraitData) -> DataFrame:
    return K.points(t.standardized, t.names, keep=["cluster"])


def age_group_calinski_harabasz(spark: SparkSession, folder: str) -> DataFrame:
    """Variance ratio of the age-group clustering of standardised traits, per study."""
    t = _age_traits(spark, folder)
    return K.calinski_harabasz(_age_points(t), len(t.names))


def age_group_silhouette(spark: SparkSession, folder: str, max_anchors: int = 2000) -> DataFrame:
    """Mean silhouette of the age-group clustering per study (anchor estimate when large)."""
    t = _age_traits(spark, folder)
    return K.silhouette(_age_points(t), len(t.names), max_anchors=max_anchors)


def age_group_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, answer rates and raw trait means of each age group of a study."""
    t = TraitData(spark, folder, [age_groups().alias("cluster"), *rate_codes()])
    return K.cluster_profile(t.oriented, PROFILE_RATES, PROFILE_MEANS)


def age_group_standardized_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean standardised traits of each age group of a study."""
    t = _age_traits(spark, folder)
    return K.standardized_profile(t.standardized, t.names)


# Reference SQL (DuckDB) over the tables registered as views by name.

TRAIT_STATISTICS_SQL = ("WITH " + _q.CURRENT_CTE + ", cells AS (" + " UNION ALL ".join(
    f"SELECT study_id, '{c}' AS variable, {_q.code(c)} AS code FROM cur" for c in _q.CODED) + """),
t AS (SELECT c.study_id, r.trait, r.orient_offset + r.orient_sign * """ + _q.num("c.code") + """ AS v
      FROM cells c JOIN variable_roles r ON r.variable = c.variable WHERE r.trait IS NOT NULL)
SELECT study_id, trait, CAST(count(v) AS BIGINT) AS n, CAST(count(*) - count(v) AS BIGINT) AS n_missing,
       avg(v) AS mean, stddev_pop(v) AS sd_pop, min(v) AS min_value, max(v) AS max_value
FROM t GROUP BY study_id, trait""")

_AGE_GROUP = ("CASE WHEN " + _q.code("age_band") + " IN ('1', '2', '3') THEN 1 WHEN "
              + _q.code("age_band") + " IN ('4', '5') THEN 2 ELSE 3 END")

CLUSTER_PROFILE_SQL = ("WITH " + _q.CURRENT_CTE + ", cells AS (" + " UNION ALL ".join(
    f"SELECT submission_id, '{c}' AS variable, {_q.code(c)} AS code FROM cur" for c in _q.CODED) + """),
t AS (SELECT c.submission_id, r.trait, r.orient_offset + r.orient_sign * """ + _q.num("c.code") + """ AS v
      FROM cells c JOIN variable_roles r ON r.variable = c.variable WHERE r.trait IS NOT NULL),
tw AS (SELECT submission_id, """ + ", ".join(
    f"max(v) FILTER (WHERE trait = '{m}') AS {m}" for m in PROFILE_MEANS) + """ FROM t GROUP BY submission_id),
rows AS (SELECT submission_id, study_id, """ + _AGE_GROUP + """ AS cluster,
         """ + _q.code("vote_choice") + " AS vc, " + _q.code("satisfaction") + " AS sat, "
    + _q.code("protest") + """ AS pr FROM cur),
j AS (SELECT rows.*, """ + ", ".join(f"tw.{m}" for m in PROFILE_MEANS) + """
      FROM rows LEFT JOIN tw USING (submission_id))
SELECT study_id, CAST(cluster AS INTEGER) AS cluster, CAST(count(*) AS BIGINT) AS n,
       """ + _q.round_even("100.0 * count(*) / sum(count(*)) OVER (PARTITION BY study_id)", 1) + """ AS sample_pct,
       """ + _q.round_even("100.0 * count(*) FILTER (WHERE vc = '4') / nullif(count(vc), 0)", 1) + """ AS positive_pct,
       """ + _q.round_even("100.0 * count(*) FILTER (WHERE sat = '1') / nullif(count(*) FILTER "
                           "(WHERE sat IN ('1', '2', '3', '4', '97')), 0)", 1) + """ AS satisfied_pct,
       """ + _q.round_even("100.0 * count(*) FILTER (WHERE pr = '1') / nullif(count(pr), 0)", 1) + """ AS protest_pct,
       """ + ", ".join(_q.round_even(f"avg({m})", 2) + f" AS {m}" for m in PROFILE_MEANS) + """
FROM j GROUP BY study_id, cluster""")
