"""Reports on the segment model: training window and rows, scaling, components, clusters,
silhouettes, fixed-centre prediction, renumbering and model persistence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.config import MODEL_INPUTS, Calendar, ModelConfig, MonitorConfig
from digiscore.functions.scoring import with_score
from digiscore.operators import model as mdl
from digiscore.operators import features as feat
from digiscore.operators.silhouette import silhouette
from digiscore.operators.segments import band_label
from digiscore.plans.history import publish_segments
from digiscore.plans.jobs import report_job
from digiscore.plans.sql_parts import CAL, RUN_DATE, WINDOW_START, features_multi_ctes, scores_ctes
from digiscore.plans.training import load_model, predict
from digiscore.sources.raw import RawDrops

# With one feature partition per drop, the 90 training partitions of the run date start here.
TRAINING_FIRST = WINDOW_START


def training_window(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), n: int = 90) -> DataFrame:
    """The n latest feature dates up to the run date, with the rows of each partition."""
    from digiscore.plans.training import training_window as window

    raw = RawDrops(spark, sf_dir)
    return window(raw.slice("customers", None, cal.run_date), cal.run_date, n, cal.span_start)


_SNAPSHOT_SIZES_SQL = r"""
firsts AS (SELECT customer_id, min(ingest_date) AS first_drop FROM customers
           WHERE ingest_date <= '{run}' AND NOT (customer_id IS NULL OR regexp_matches(customer_id, '^\s*$'))
           GROUP BY customer_id),
sizes AS (SELECT dates.dt, count(f.customer_id)::BIGINT AS rows FROM dates LEFT JOIN firsts f ON f.first_drop <= dates.dt
          GROUP BY dates.dt HAVING count(f.customer_id) > 0)"""

TRAINING_WINDOW_SQL = f"""
WITH dates AS (SELECT strftime(d, '%Y-%m-%d') AS dt FROM range(DATE '{CAL.span_start}', DATE '{RUN_DATE}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
{_SNAPSHOT_SIZES_SQL.format(run=RUN_DATE)}
SELECT dt, rows FROM sizes ORDER BY dt DESC LIMIT 90
"""


def _training_features(spark: SparkSession, sf_dir: str, cal: Calendar, n: int = 90) -> DataFrame:
    job = report_job(spark, sf_dir)
    return job.feature_rows(job.training_dates(cal.run_date, n))


def training_set(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """The seven zero-filled model inputs of every customer in every training partition."""
    return mdl.model_inputs(_training_features(spark, sf_dir, cal), ["dt", "customer_id"])


_ZERO = "CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN 0.0 ELSE {c}::DOUBLE END AS {c}"
_INPUTS_SQL = ", ".join(_ZERO.format(c=c) for c in MODEL_INPUTS)

TRAINING_SET_SQL = f"""
WITH {features_multi_ctes(TRAINING_FIRST, RUN_DATE)}
SELECT dt, customer_id, {_INPUTS_SQL} FROM features_m
"""


def _moments_rows(m: mdl.Moments) -> list[tuple]:
    return [(c, i + 1, m.means[i], m.stddevs[i]) for i, c in enumerate(MODEL_INPUTS)]


def feature_moments(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Mean and population standard deviation of each model input over the training rows."""
    m = mdl.input_moments(training_set(spark, sf_dir, cal))
    return spark.createDataFrame(_moments_rows(m), "feature string, position int, mean double, stddev double")


FEATURE_MOMENTS_SQL = f"""
WITH {features_multi_ctes(TRAINING_FIRST, RUN_DATE)},
ts AS (SELECT {_INPUTS_SQL} FROM features_m)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, avg({c}) AS mean, stddev_pop({c}) AS stddev FROM ts"
    for i, c in enumerate(MODEL_INPUTS)
)


def standardize_inputs(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Training rows with each input centred and divided by its population deviation (1 when constant)."""
    inputs = training_set(spark, sf_dir, cal)
    return mdl.standardized(inputs, mdl.input_moments(inputs), ["dt", "customer_id"])


_STD_SQL = f"""
WITH {features_multi_ctes(TRAINING_FIRST, RUN_DATE)},
ts AS (SELECT dt, customer_id, {_INPUTS_SQL} FROM features_m),
mo AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) > 0 THEN stddev_pop({c}) ELSE 1 END AS s_{c}" for c in MODEL_INPUTS)} FROM ts),
sd AS (SELECT dt, customer_id, {", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in MODEL_INPUTS)} FROM ts, mo)"""

STANDARDIZE_INPUTS_SQL = f"{_STD_SQL}\nSELECT * FROM sd"


def feature_covariance(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Population covariance of the standardised inputs, one row per ordered pair."""
    _, cov = mdl.moments_and_covariance(training_set(spark, sf_dir, cal))
    rows = [(a, b, float(cov[i, j])) for i, a in enumerate(MODEL_INPUTS) for j, b in enumerate(MODEL_INPUTS)]
    return spark.createDataFrame(rows, "row_feature string, col_feature string, value double")


FEATURE_COVARIANCE_SQL = f"{_STD_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS row_feature, '{b}' AS col_feature, avg({a} * {b}) AS value FROM sd"
    for a in MODEL_INPUTS
    for b in MODEL_INPUTS
)


def _components(spark: SparkSession, sf_dir: str, cal: Calendar, cfg: ModelConfig = ModelConfig()):
    inputs = training_set(spark, sf_dir, cal)
    m, cov = mdl.moments_and_covariance(inputs)
    return mdl.principal_components(cov, cfg.components), m, mdl.standardized(inputs, m, ["dt", "customer_id"])


def pca_components(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """The six leading principal components of the standardised training inputs."""
    comps, _, _ = _components(spark, sf_dir, cal)
    rows = [(j + 1, float(comps.ratios[j]), [float(x) for x in comps.loadings[j]]) for j in range(len(comps.ratios))]
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, loadings array<double>")


def pca_projection_day(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """The run date's customers in the six-component space of the training rows."""
    comps, m, _ = _components(spark, sf_dir, cal)
    day = mdl.model_inputs(feat.build_features(RawDrops(spark, sf_dir), cal.run_date), ["customer_id"])
    pts = mdl.project(mdl.standardized(day, m, ["customer_id"]), comps, ["customer_id"])
    pcs = mdl.pc_names(len(comps.ratios))
    return pts.select(
        "customer_id",
        F.array(*pcs).alias("coords"),
        F.aggregate(F.array(*pcs), F.lit(0.0), lambda acc, x: acc + x * x).alias("sq_norm"),
    )


def fit_kmeans(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Four cluster centres of the training rows in component space, with the rows nearest each."""
    comps, m, std = _components(spark, sf_dir, cal, cfg)
    pts = mdl.project(std, comps, ["dt", "customer_id"]).persist()
    try:
        km = mdl.fit_kmeans(pts, cfg.clusters, cfg)
        from pyspark.ml.feature import VectorAssembler

        assigned = km.transform(VectorAssembler(inputCols=mdl.pc_names(cfg.components), outputCol="pc_vector").transform(pts))
        counts = {int(r["cluster"]): int(r["n"]) for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
        rows = [(i, counts.get(i, 0), c) for i, c in enumerate(mdl.centers_of(km))]
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, "cluster int, rows bigint, centroid array<double>")


def _day_points(spark: SparkSession, sf_dir: str, cal: Calendar) -> DataFrame:
    """The run date's features: model inputs standardised with the day's own moments, plus cdi."""
    f = with_score(feat.build_features(RawDrops(spark, sf_dir), cal.run_date))
    inputs = mdl.model_inputs(f, ["customer_id", "cdi"])
    m = mdl.input_moments(inputs)
    return mdl.standardized(inputs, m, ["customer_id", "cdi"])


def silhouette_exact(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), monitor: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Exact silhouette of the run date's customers grouped by score band, in standardised input space."""
    pts = _day_points(spark, sf_dir, cal).withColumn("band", band_label("cdi", monitor.band_width))
    r = silhouette(pts, list(MODEL_INPUTS), "band")
    return spark.createDataFrame([(r.rows, r.clusters, r.silhouette)], "rows bigint, clusters int, silhouette double")


_DAY_STD_SQL = f"""
WITH {scores_ctes(RUN_DATE)},
fi AS (SELECT f.customer_id, s.cdi // 20 AS band, {", ".join(_ZERO.format(c="f." + c).replace(" AS f.", " AS ") for c in MODEL_INPUTS)}
       FROM features f JOIN scores s USING (customer_id)),
mo AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) > 0 THEN stddev_pop({c}) ELSE 1 END AS s_{c}" for c in MODEL_INPUTS)} FROM fi),
p AS (SELECT row_number() OVER () AS id, band, {", ".join(f"({c} - m_{c}) / s_{c} AS x{i}" for i, c in enumerate(MODEL_INPUTS))} FROM fi, mo)"""

SILHOUETTE_EXACT_SQL = f"""{_DAY_STD_SQL},
d AS (SELECT p.id, p.band, q.band AS other, sqrt({" + ".join(f"(p.x{i} - q.x{i}) ** 2" for i in range(len(MODEL_INPUTS)))}) AS dist
      FROM p JOIN p q ON p.id <> q.id),
m AS (SELECT id, band, other, avg(dist) AS md FROM d GROUP BY ALL),
sizes AS (SELECT band, count(*) AS n FROM p GROUP BY band),
ab AS (SELECT p.id, p.band,
              (SELECT md FROM m WHERE m.id = p.id AND m.other = p.band) AS a,
              (SELECT min(md) FROM m WHERE m.id = p.id AND m.other <> p.band) AS b
       FROM p),
s AS (SELECT CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT (SELECT count(*) FROM p)::BIGINT AS rows, (SELECT count(*) FROM sizes)::INTEGER AS clusters,
       CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN -1.0 ELSE avg(s) END AS silhouette FROM s
"""

#: Largest relative error of the estimated silhouette.
ESTIMATE_ERROR = 0.05


def silhouette_estimate(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), monitor: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Silhouette within 5% of the exact value, from as many hash-chosen points as that takes."""
    pts = _day_points(spark, sf_dir, cal).withColumn("band", band_label("cdi", monitor.band_width))
    r = silhouette(pts, list(MODEL_INPUTS), "band", error=ESTIMATE_ERROR)
    return spark.createDataFrame(
        [(r.rows, r.clusters, r.silhouette, r.probe_rows)], "rows bigint, clusters int, silhouette double, probe_rows bigint"
    )


# The fixed centres of the prediction report: every coordinate -1, 0, 1 and 2.
FIXED_CENTRE_VALUES = (-1.0, 0.0, 1.0, 2.0)


def nearest_centre(pts: DataFrame, centres: list[list[float]], cols: list[str]) -> DataFrame:
    """segment = index of the nearest centre (smaller index on ties) and distance to it."""
    dists = []
    for i, c in enumerate(centres):
        sq = None
        for col, v in zip(cols, c):
            term = (F.col(col) - F.lit(float(v))) * (F.col(col) - F.lit(float(v)))
            sq = term if sq is None else sq + term
        dists.append(F.struct(F.sqrt(sq).alias("distance"), F.lit(i).alias("segment")))
    best = F.array_min(F.array(*dists))
    return pts.withColumn("_best", best).withColumn("segment", F.col("_best.segment")).withColumn(
        "distance", F.col("_best.distance")
    ).drop("_best")


def predict_nearest_centroid(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Each customer of the run date labelled with the nearest of four fixed centres."""
    centres = [[v] * len(MODEL_INPUTS) for v in FIXED_CENTRE_VALUES]
    pts = _day_points(spark, sf_dir, cal)
    return nearest_centre(pts, centres, list(MODEL_INPUTS)).select("customer_id", "segment", "distance")


PREDICT_NEAREST_CENTROID_SQL = f"""{_DAY_STD_SQL.replace("row_number() OVER () AS id", "customer_id AS id")},
d AS (SELECT id, seg, sqrt({" + ".join(f"(x{i} - v) ** 2" for i in range(len(MODEL_INPUTS)))}) AS distance
      FROM p, (VALUES (0, -1.0), (1, 0.0), (2, 1.0), (3, 2.0)) c(seg, v))
SELECT id AS customer_id, arg_min(seg, [distance, seg]) ::INTEGER AS segment, min(distance) AS distance FROM d GROUP BY id
"""


def centroid_segment_history(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), monitor: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Daily segments from the fixed centres (each day standardised on its own), with hysteresis."""
    job = report_job(spark, sf_dir)
    days = cal.history_dates()
    job.build_feature_history(days)
    centres = [[v] * len(MODEL_INPUTS) for v in FIXED_CENTRE_VALUES]

    def labels_of(day: str) -> DataFrame:
        f = with_score(job.warehouse.features.read_day(day))
        inputs = mdl.model_inputs(f, ["customer_id", "cdi"])
        std = mdl.standardized(inputs, mdl.input_moments(inputs), ["customer_id", "cdi"])
        return nearest_centre(std, centres, list(MODEL_INPUTS)).select("customer_id", "cdi", F.col("segment").alias("label"))

    target = job.warehouse.sub("centroid").segments
    return publish_segments(target, days, labels_of, monitor.hysteresis_delta).select("customer_id", "dt", "cdi", "segment")


def _fit(spark: SparkSession, sf_dir: str, cal: Calendar, cfg: ModelConfig = ModelConfig()):
    job = report_job(spark, sf_dir)
    return job, job.train(cal.run_date)


def cluster_renumber_by_score(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Fitted clusters numbered by ascending mean score of their training rows."""
    _, r = _fit(spark, sf_dir, cal)
    rows = [(r.mapping[c], r.cluster_mean_cdi[c], r.cluster_rows[c]) for c in sorted(r.mapping)]
    return spark.createDataFrame(rows, "segment int, mean_cdi double, rows bigint")


def train_segment_model(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Fit the daily model on the last 90 feature partitions; save it and report its silhouette."""
    _, r = _fit(spark, sf_dir, cal)
    return spark.createDataFrame(
        [(len(r.centers), r.partitions, r.training_rows, r.silhouette)],
        "k int, partitions int, training_rows bigint, silhouette double",
    )


def model_save_reload(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Labels of the run date's customers from the fitted model and from its saved and reloaded copy."""
    job, r = _fit(spark, sf_dir, cal)
    path = job.warehouse.model_path(cal.run_date)
    reloaded = load_model(path, spark.newSession())
    feats = feat.build_features(RawDrops(spark, sf_dir), cal.run_date)
    before = predict(r.pipeline, feats, ["customer_id"]).withColumnRenamed("segment", "label_before")
    after = predict(reloaded, feats, ["customer_id"]).withColumnRenamed("segment", "label_after")
    return before.join(after, "customer_id").select("customer_id", "label_before", "label_after")


def train_model_history(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Refit the model for every date of the history window, each on its own 90 latest partitions."""
    days = cal.history_dates()
    fits = report_job(spark, sf_dir).train_many(days)
    rows = [(d, len(r.centers), r.partitions, r.training_rows, r.silhouette) for d, r in fits.items()]
    return spark.createDataFrame(rows, "dt string, k int, partitions int, training_rows bigint, silhouette double")
