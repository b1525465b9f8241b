"""Model jobs: the labelled feature table and its exports, the sponsored-page forest, its grid
search, scoring of new pages, single trees, regression-tree depth curves and the digit network."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.functions.text import keyed_uniform
from pageloom.operators import features as FT
from pageloom.operators import labels as L
from pageloom.operators import metrics as M
from pageloom.operators import models as ML
from pageloom.operators import sampling as S
from pageloom.operators import vectors as V
from pageloom.plans import common as C
from pageloom.session import exists, materialize, new_output_dir
from pageloom.sources import files as IO
from pageloom.sources.tables import read_table

# item counts and a two-number append, callable by name from SQL text
ITEM_COUNT_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION item_count(a ARRAY<STRING>) RETURNS INT "
    "RETURN CASE WHEN a IS NULL THEN NULL ELSE size(a) END"
)
APPEND_TWO_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION append_two(v ARRAY<DOUBLE>, a DOUBLE, b DOUBLE) RETURNS ARRAY<DOUBLE> "
    "RETURN concat(v, array(a, b))"
)
LINK_IMAGE_FEATURES_SQL = """
SELECT id,
       item_count(links) AS links_cnt,
       item_count(images) AS images_cnt,
       append_two(tf, CAST(item_count(links) AS DOUBLE), CAST(item_count(images) AS DOUBLE)) AS features
FROM labelled_pages
"""

#: Memory for the copies of the images that networks trained at the same time hold.
COPIES_BYTES = 2_000_000_000


def _feature_table(spark: SparkSession, data_dir: str, num_features: int = 20) -> DataFrame:
    return FT.hashed_features(C.labelled_records(spark, data_dir), num_features)


def page_feature_vectors(spark: SparkSession, data_dir: str, num_features: int = 20, out_dir: str | None = None) -> DataFrame:
    """The labelled feature table, written as Parquet and read back."""
    out = out_dir or new_output_dir(spark, "page_features")
    _feature_table(spark, data_dir, num_features).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def register_sql_functions(spark: SparkSession) -> None:
    """Register item_count and append_two for use by name in SQL statements of the session."""
    spark.sql(ITEM_COUNT_SQL)
    spark.sql(APPEND_TWO_SQL)


def sql_functions(spark: SparkSession, data_dir: str, num_features: int = 20) -> DataFrame:
    """Link and image counts and the appended feature array, computed by SQL functions by name."""
    register_sql_functions(spark)
    recs = materialize(C.labelled_records(spark, data_dir))
    feats = FT.hashed_features(recs, num_features).select("id", "tf")
    recs.select("id", "links", "images").join(feats, "id").createOrReplaceTempView("labelled_pages")
    return spark.sql(LINK_IMAGE_FEATURES_SQL)


def export_libsvm(spark: SparkSession, data_dir: str, num_features: int = 20, out_dir: str | None = None) -> DataFrame:
    """The labelled feature table written as 1-based sparse text files and read back with its width."""
    out = out_dir or new_output_dir(spark, "page_features_libsvm")
    IO.write_libsvm(_feature_table(spark, data_dir, num_features), out)
    return IO.read_libsvm(spark, out, num_features + 2)


def _split(spark, data_dir, seed):
    """70/30 split of the labelled records, read from a checkpoint so pages are parsed once."""
    lab = materialize(C.labelled_records(spark, data_dir).select("id", "text", "label", "links", "images"))
    return S.train_test(lab, seed)


def _evaluate(scored: DataFrame) -> dict:
    """n, accuracy, majority share and PR area of a scored test set (label 1 positive)."""
    scored = materialize(scored.select("label", "pred_label", "p1"))
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("pred_label") == F.col("label")).cast("double")).alias("accuracy"),
        F.count_if(F.col("label") == 1).alias("pos"),
    ).first()
    n = agg["n"]
    counts = scored.groupBy("label").count().agg(F.max("count")).first()[0]
    rows = scored.select(F.col("label").alias("y"), F.col("p1").alias("s"))
    pr = M.curve_areas(M.threshold_curve(rows)).first()["area_under_pr"] if n else None
    return {
        "n": n,
        "accuracy": agg["accuracy"],
        "majority_baseline": (counts / n) if n else None,
        "area_under_pr": pr if agg["pos"] else None,
    }


def sponsored_text_model(
    spark: SparkSession, data_dir: str, seed: int = 36, fractions: dict | None = None, model_dir: str | None = None,
    split: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Fit the text forest on a 70/30 split (every feature step on training rows only), save it in a new folder,
    and evaluate the hold-out with restored labels. split gives both parts if the caller has them."""
    train, test = split or _split(spark, data_dir, seed)
    if fractions is not None:
        train = S.stratified_sample(train, fractions, seed)
    train = train.persist()
    try:
        n_train = train.count()
        pipe, _, _ = ML.text_pipeline(20, 10, 4, seed)
        model = pipe.fit(train)
    finally:
        train.unpersist()
    path = model_dir or new_output_dir(spark, "sponsored_text_model")
    model.save(path)
    ev = _evaluate(ML.score(model, test))
    schema = "n_train bigint, n_test bigint, accuracy double, majority_baseline double, area_under_pr double"
    return spark.createDataFrame(
        [(n_train, ev["n"], ev["accuracy"], ev["majority_baseline"], ev["area_under_pr"])], schema
    )


def sponsored_model_tuning(spark: SparkSession, data_dir: str, seed: int = 36, model_dir: str | None = None,
                           features=(10, 20, 100), trees=(3, 5, 10),
                           split: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """3-fold grid search over feature size x tree count on training rows, best refit on all of them and saved."""
    train, test = split or _split(spark, data_dir, seed)
    model, settings, metrics, best = ML.grid_search(train, seed, features, trees)
    model.save(model_dir or new_output_dir(spark, "sponsored_model_tuned"))
    ev = _evaluate(ML.score(model, ML.with_counts(test)))
    rows = [
        (*setting, metric, i == best, *((ev["area_under_pr"], ev["accuracy"]) if i == best else (None, None)))
        for i, (setting, metric) in enumerate(zip(settings, metrics))
    ]
    schema = ("num_features int, num_trees int, cv_area_under_pr double, best boolean, "
              "test_area_under_pr double, test_accuracy double")
    return spark.createDataFrame(rows, schema)


def promote_best_model(spark: SparkSession, data_dir: str, seed: int = 36, text_dir: str | None = None,
                       tuned_dir: str | None = None, current_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Compare the text-only and the tuned model on the same hold-out pages, save the better one in current_dir and
    write its scores of all unlabelled pages to out_dir.

    text_dir and tuned_dir hold models trained earlier with this seed; without them both are trained first. The larger
    area under the precision-recall curve wins, then the higher accuracy, then the text-only model.
    """
    records = materialize(C.current_records(spark, data_dir).select("id", "text", "links", "images"))
    deduped = materialize(C.deduped_labels(spark, data_dir))
    split = S.train_test(L.labelled_records(records, deduped), seed)
    found = []
    for name, path, train in (("text", text_dir, sponsored_text_model), ("tuned", tuned_dir, sponsored_model_tuning)):
        if path is None:
            path = new_output_dir(spark, f"sponsored_model_{name}")
            train(spark, data_dir, seed=seed, model_dir=path, split=split)
        model = PipelineModel.load(path)
        found.append((name, model, _evaluate(ML.score(model, ML.with_counts(split[1])))))
    worth = lambda ev: [-math.inf if ev[m] is None else ev[m] for m in ("area_under_pr", "accuracy")]
    promoted, model, _ = max(found, key=lambda f: worth(f[2]))  # the first of equals
    model.save(current_dir or new_output_dir(spark, "sponsored_model_current"))
    score_records(model, records, deduped).write.parquet(out_dir or new_output_dir(spark, "page_scores_promoted"))
    return spark.createDataFrame(
        [(name, ev["n"], ev["accuracy"], ev["area_under_pr"], name == promoted) for name, _, ev in found],
        "model string, n_test bigint, accuracy double, area_under_pr double, promoted boolean",
    )


def monthly_model_backtest(spark: SparkSession, data_dir: str, seed: int = 36) -> DataFrame:
    """How the text model would have done on each month's pages if trained on all earlier months only.

    Every step that learns is fitted on the earlier months. Months whose earlier ones hold a single label have no metrics.
    """
    text_steps, learning = ML.split_pipeline(ML.text_pipeline(20, 10, 4, seed)[0])
    month = F.trunc(F.col("fetched_at").cast("date"), "month").alias("month")
    labelled = C.labelled_records(spark, data_dir).where("fetched_at IS NOT NULL").select("id", "text", "label", month)
    pages = materialize(text_steps.transform(labelled).select("month", "label", "terms"))
    counts = pages.groupBy("month", "label").count().collect()  # two rows a month

    def one(month) -> tuple:
        earlier = [r for r in counts if r["month"] < month]
        now = [r["count"] for r in counts if r["month"] == month]
        accuracy = area = None
        if len({r["label"] for r in earlier}) > 1:
            model = learning.fit(pages.where(F.col("month") < month))
            ev = _evaluate(ML.score(model, pages.where(F.col("month") == month)))
            accuracy, area = ev["accuracy"], ev["area_under_pr"]
        return month, sum(r["count"] for r in earlier), sum(now), max(now) / sum(now), accuracy, area

    rows = ML.fit_many([lambda m=m: one(m) for m in sorted({r["month"] for r in counts})[1:]])
    schema = "month date, n_train bigint, n_test bigint, majority_baseline double, accuracy double, area_under_pr double"
    return spark.createDataFrame(rows, schema)


def score_new_pages(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score current records without a known label using a saved text model; write and return the scores.

    Without model_dir a model is trained first; a model_dir without a model is an error.
    """
    return _score_unlabelled(spark, data_dir, sponsored_text_model, model_dir, out_dir)


def tuned_model_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Like score_new_pages, with the best model of sponsored_model_tuning, which also uses link and image counts."""
    return _score_unlabelled(spark, data_dir, sponsored_model_tuning, model_dir, out_dir)


def _score_unlabelled(spark, data_dir, train, model_dir, out_dir) -> DataFrame:
    path = model_dir
    if path is not None and not exists(spark, path):
        raise FileNotFoundError(f"no model in {path}")
    if path is None:
        path = new_output_dir(spark, "sponsored_model")
        train(spark, data_dir, model_dir=path)
    model = PipelineModel.load(path)
    scores = score_records(model, C.current_records(spark, data_dir), C.deduped_labels(spark, data_dir))
    out = out_dir or new_output_dir(spark, "page_scores_new")
    scores.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def score_records(model: PipelineModel, records: DataFrame, deduped: DataFrame) -> DataFrame:
    """Probability of label 1 and restored predicted label for records without a known label."""
    known = deduped.where(F.col("label").isNotNull()).select("id")
    todo = ML.with_counts(records.join(known, "id", "left_anti")).select("id", "text", "links_cnt", "images_cnt")
    scored = ML.score(model, todo)
    return scored.select("id", F.col("p1").alias("probability"), F.col("pred_label").alias("prediction"))


def forest_settings_comparison(spark: SparkSession, data_dir: str, rates=(0.5, 1.0), subsets=("all", "sqrt", "onethird"),
                               seed: int = 36) -> DataFrame:
    """One forest per subsampling rate and feature subset on the same split and text features, with its metrics.

    The feature steps are fitted once, on training rows; only the forests differ.
    """
    train, test = _split(spark, data_dir, seed)
    *steps, _ = ML.text_pipeline(20, 10, 4, seed)[0].getStages()
    prepared = Pipeline(stages=steps).fit(train)
    keep = ["label", ML.LABEL_INDEX, "features"]
    train, test = (materialize(prepared.transform(part).select(*keep)) for part in (train, test))

    def one(rate: float, subset: str) -> tuple:
        forest = ML.forest(10, 4, seed, rate, subset).fit(train)
        on_train, on_test = (_evaluate(ML.score(forest, part, labels=ML.index_labels(prepared))) for part in (train, test))
        return float(rate), subset, on_train["area_under_pr"], on_test["area_under_pr"], on_test["accuracy"]

    rows = ML.fit_many([lambda r=r, s=s: one(r, s) for r in rates for s in subsets])
    schema = ("subsampling_rate double, feature_subset string, train_area_under_pr double, test_area_under_pr double, "
              "test_accuracy double")
    return spark.createDataFrame(rows, schema)


def tree_classifier(spark: SparkSession, data_dir: str, impurity: str = "gini", max_depth: int = 5,
                    min_info_gain: float = 0.0, max_bins: int = 32, seed: int = 36) -> DataFrame:
    """One decision tree fitted on the 70% training part of the feature table, scored on the rest."""
    feats = _feature_table(spark, data_dir).withColumn("features", array_to_vector("features"))
    split = S.assign_split(feats, [0.7, 0.3], seed)
    train, test = split.where("split = 0"), split.where("split = 1")
    model = ML.tree_classifier(impurity, max_depth, min_info_gain, max_bins, seed).fit(train)
    scored = ML.score(model, test)
    return scored.select("id", "label", F.col("p1").alias("probability"), F.col("pred_label").alias("prediction"))


def sine_sample(events: DataFrame, seed: int = 36) -> DataFrame:
    """x = 5u, y = sin(x) + 0.4v - 0.2 and a split draw w, all keyed by event_id and seed."""
    ids = events.select("event_id")
    u = keyed_uniform("event_id", seed, "sine-x")
    v = keyed_uniform("event_id", seed, "sine-noise")
    w = keyed_uniform("event_id", seed, "sine-split")
    x = F.lit(5.0) * u
    return ids.select(
        "event_id", x.alias("x"), (F.sin(x) + F.lit(0.4) * v - F.lit(0.2)).alias("y"), (w < 0.7).alias("train")
    )


def tree_depth_validation_curve(spark: SparkSession, data_dir: str, seed: int = 36, folds: int = 5, parallelism: int = 4) -> DataFrame:
    """Training, hold-out and 5-fold cross-validated MSE of regression trees for depths 1..9.

    One deep tree is fitted per training set; its errors at smaller depths come from cutting its branches.
    """
    from pyspark.ml.feature import VectorAssembler

    depths = range(1, 10)
    data = sine_sample(read_table(spark, data_dir, "events"), seed)
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(data)
    data = data.withColumn("fold", F.least(F.floor(keyed_uniform("event_id", seed, "sine-fold") * folds), F.lit(folds - 1)).cast("int"))
    data = data.persist()
    try:
        train, hold = data.where("train"), data.where("not train")

        def grown(rows: DataFrame, *tested: DataFrame) -> list[list[float | None]]:
            """Errors at all depths, for each tested table, of the tree fitted on rows."""
            tree = ML.regression_tree(max(depths), seed).fit(rows)
            return [ML.errors_by_depth(tree, df, depths) for df in tested]

        def fold(k: int) -> list[list[float | None]]:
            return grown(train.where(F.col("fold") != k), train.where(F.col("fold") == k))

        (fitted, held), *parts = ML.fit_many([lambda: grown(train, train, hold), *[lambda k=k: fold(k) for k in range(folds)]], parallelism)
        rows = []
        for at, depth in enumerate(depths):
            errors = [e[at] for (e,) in parts if e[at] is not None]
            rows.append((depth, fitted[at], held[at], sum(errors) / len(errors) if errors else None))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "max_depth int, train_mse double, holdout_mse double, cv_mse double")


def _summary(model):
    s = model.summary
    return s() if callable(s) else s


def _digits(spark, data_dir) -> DataFrame:
    """subset, label and features of the valid images, in at most three parts per core.

    In every step of a fit each part sends a gradient as large as the network.
    """
    images = V.valid_digits(read_table(spark, data_dir, "digit_images")).coalesce(3 * spark.sparkContext.defaultParallelism)
    return ML.digit_features(images).select("subset", "label_d", "features")


def _accuracy(model, df) -> float | None:
    return model.transform(df).agg(F.avg((F.col("prediction") == F.col("label_d")).cast("double"))).first()[0]


def _loss(model, df) -> float | None:
    """Mean cross-entropy of a fitted network."""
    right = F.greatest(F.element_at(vector_to_array("probability"), F.col("label_d").cast("int") + 1), F.lit(1e-300))
    return model.transform(df).agg(F.avg(-F.log(right))).first()[0]


def digit_network_training(spark: SparkSession, data_dir: str, hidden=(64,), step_size: float = 0.03,
                           iterations: int = 100, seed: int = 36, solver: str = "l-bfgs") -> DataFrame:
    """Train a perceptron (sigmoid hidden layers, softmax output) and report loss per iteration."""
    d = _digits(spark, data_dir).persist()
    try:
        model = ML.digit_network(hidden, step_size, iterations, seed, solver).fit(d.where(F.col("subset") == "train"))
        acc = _accuracy(model, d.where(F.col("subset") == "test"))
    finally:
        d.unpersist()
    hist = list(_summary(model).objectiveHistory)[1:]  # the first is the loss before training
    rows = [(i + 1, float(v), acc if i == len(hist) - 1 else None) for i, v in enumerate(hist)]
    return spark.createDataFrame(rows, "iteration int, loss double, test_accuracy double")


def digit_architecture_sweep(spark: SparkSession, data_dir: str, iterations: int = 100, seed: int = 36,
                             parallelism: int = 12) -> DataFrame:
    """Twelve named runs: learning rate x hidden layer count x width, trained by gradient descent.

    Each run holds its own copy of the images, so fewer than parallelism go at once if their copies would be large.
    """
    d = _digits(spark, data_dir).persist()
    try:
        train, val = d.where(F.col("subset") == "train"), d.where(F.col("subset") == "validation")
        grid = [(lr, h, w) for lr in (1e-3, 1e-4, 1e-5) for h in (1, 2) for w in (32, 64)]

        def one(lr, h, w):
            m = ML.digit_network(tuple([w] * h), lr, iterations, seed, solver="gd").fit(train)
            name = "lr_%.0E,hidden=%d,width=%d" % (lr, h, w)
            return (name, lr, h, w, _loss(m, train), _accuracy(m, val))

        at_once = COPIES_BYTES // max(1, train.count() * V.N_PIXELS * 8)
        rows = ML.fit_many([lambda g=g: one(*g) for g in grid], min(parallelism, max(1, at_once)))
    finally:
        d.unpersist()
    return spark.createDataFrame(
        rows, "run string, learning_rate double, hidden int, width int, final_loss double, validation_accuracy double"
    )
