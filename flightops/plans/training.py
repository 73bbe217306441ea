"""Training jobs over prepared CSV lines: vocabulary, features, split, models and reports."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.model import dataset, evaluation, tuning
from flightops import __version__
from flightops.model.backtest import backtest_latest_year
from flightops.model.boosted import (
    DEFAULT_PARAMS,
    CancellationModel,
    fit_classifier,
    latest_version,
    load_or_train,
    save_version,
)
from flightops.functions import hash_below
from flightops.model.encoding import CATEGORICAL, NUMERIC, CategoryEncoding, category_index, fit_encoding, sparse_features
from flightops.model.scaling import scaling_factors
from flightops.model.stump import StumpModel, fit_stump
from flightops.operators.prepare import TRAINING_COLUMNS, drop_incomplete
from flightops.plans import exploration, preparation
from flightops.session import folder_state, new_folder, path_exists, scratch_root
from flightops.sources.prepared_csv import parse_prepared_lines
from flightops.sources.tables import table_from_folder

def training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_from_folder(spark, data_dir, "training_csv")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.clean_rows(training_lines(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with their ``is_test`` flag."""
    return dataset.with_split(clean(spark, data_dir))


def model_store(spark: SparkSession, data_dir: str) -> str:
    """Folder of the saved versions of the cancellation model trained from ``data_dir``.

    The name depends on the table's files (their number, size and last change), the library version
    and the boosting settings, so a model fitted to other rows or in another way is never picked up.
    Each training run adds a version; scoring jobs load the newest.
    """
    folder = data_dir.rstrip("/")
    files = folder_state(spark, f"{folder}/training_csv.parquet")
    key = "|".join([folder, repr(files), __version__, repr(sorted(DEFAULT_PARAMS.items()))])
    tag = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{scratch_root(spark)}/models/cancellation-{tag}"


def run_read_prepared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_prepared_lines(training_lines(spark, data_dir))


def run_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_index(clean(spark, data_dir))


def run_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean(spark, data_dir)
    return sparse_features(rows, fit_encoding(rows), dataset.ROW_KEY)


def run_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.train_test_split(clean(spark, data_dir))


def run_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(spark, data_dir)
    index = fit_encoding(rows).index_frame(spark)
    return scaling_factors(rows.where(~F.col("is_test")), index)


def vocabulary(spark: SparkSession, data_dir: str) -> CategoryEncoding:
    """The codes of the clean training rows, as the one-split and full models see them."""
    return fit_encoding(clean(spark, data_dir))


def stump(spark: SparkSession, data_dir: str) -> tuple[StumpModel, CategoryEncoding, DataFrame]:
    """The one-split model fitted on the train rows, its vocabulary and the split clean rows."""
    rows = split_rows(spark, data_dir)
    encoding = fit_encoding(rows)
    model = fit_stump(rows.where(~F.col("is_test")), encoding.index_frame(spark))
    return model, encoding, rows


def run_stump_model(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, _ = stump(spark, data_dir)
    return model.leaves(spark)


def run_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, rows = stump(spark, data_dir)
    return model.predict(rows).select("file_name", "line_no", "cancelled", "p_cancelled", "prediction")


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, rows = stump(spark, data_dir)
    return evaluation.classification_report(model.predict(rows.where(F.col("is_test"))))


def run_majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.majority_baseline(split_rows(spark, data_dir).where(F.col("is_test")))


@contextmanager
def kept(rows: DataFrame, *extra: str) -> Iterator[DataFrame]:
    """What a fit reads of clean rows, held in memory while the block runs so that they are parsed once."""
    rows = rows.select(*CATEGORICAL, *NUMERIC, "cancelled", "is_test", *extra).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def train_model(rows: DataFrame, **params) -> CancellationModel:
    """Fit the full model on the train rows of ``rows`` (clean rows with ``is_test``)."""
    with kept(rows) as clean_rows:
        return fit_classifier(clean_rows, clean_rows.where(~F.col("is_test")), **params)


def run_fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full boosted-tree model on train rows, keep it for scoring, predict test rows."""
    rows = split_rows(spark, data_dir)
    model = train_model(rows)
    save_version(spark, model, model_store(spark, data_dir))
    test = rows.where(F.col("is_test")).select("file_name", "line_no", "cancelled", "uniquecarrier", "origin", "dest", "week", "hour")
    return model.predict(test).select("file_name", "line_no", "cancelled", "p_cancelled", "prediction")


def current_model(spark: SparkSession, data_dir: str) -> CancellationModel | None:
    """The newest model kept for ``data_dir``, or None when none has been trained."""
    latest = latest_version(spark, model_store(spark, data_dir))
    return None if latest is None else CancellationModel.load(latest)


def trained_model(
    spark: SparkSession, data_dir: str, reuse: bool = True, store: str | None = None
) -> CancellationModel:
    """The newest model in the folder ``store``, by default the one kept for ``data_dir``.

    When that folder has no model yet, one is trained from ``data_dir`` and saved there first.
    """
    store = store or model_store(spark, data_dir)
    return load_or_train(spark, store, reuse, lambda: train_model(split_rows(spark, data_dir)))


def run_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model, save it to a fresh folder, load it back and score every clean row with both.

    Both models run in one plan: the original's outputs are kept, its intermediate columns
    dropped, and the loaded model scores the same rows again.
    """
    model = train_model(split_rows(spark, data_dir))
    path = new_folder(spark, "model-roundtrip")
    model.save(path)
    loaded = CancellationModel.load(path)
    rows = clean(spark, data_dir).select("file_name", "line_no", "uniquecarrier", "origin", "dest", "week", "hour")
    first = model.probability(rows).withColumnRenamed("p_cancelled", "p_original")
    both = loaded.probability(first).withColumnRenamed("p_cancelled", "p_loaded")
    return both.select("file_name", "line_no", "p_original", "p_loaded")


def run_train_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job: fit the full model, save it as one reloadable folder, report hold-out quality.

    The model is saved as a new version of the model kept for ``data_dir``; the report is
    printed and written beside that version as Parquet.
    """
    return train_and_report(spark, split_rows(spark, data_dir), model_store(spark, data_dir))


def train_and_report(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Fit on the train rows of ``rows``, save the model in ``store`` and report on the test rows.

    The rows are parsed once and kept until the report is written.
    """
    with kept(rows) as clean_rows:
        model = fit_classifier(clean_rows, clean_rows.where(~F.col("is_test")))
        return save_and_report(spark, model, clean_rows.where(F.col("is_test")), store)


def save_and_report(spark: SparkSession, model: CancellationModel, test: DataFrame, store: str) -> DataFrame:
    """Save ``model`` as a new version in ``store``; print its report on ``test`` and write it beside the version."""
    path = save_version(spark, model, store)
    report = evaluation.classification_report(model.predict(test))
    report.write.mode("errorifexists").parquet(f"{path}-report")
    saved = spark.read.parquet(f"{path}-report")
    saved.show(truncate=False)
    return saved


def run_tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosting settings on held-back train rows; fit, report and save the best one.

    Returns the comparison. The model goes to the folder of ``tuned_store``.
    """
    rows = split_rows(spark, data_dir).withColumn("validates", tuning.validates())
    with kept(rows, "validates") as clean_rows:
        test, train = clean_rows.where(F.col("is_test")), clean_rows.where(~F.col("is_test"))
        compared, model = tuning.tune_classifier(clean_rows, train)
        save_and_report(spark, model, test, tuned_store(spark, data_dir))
    return compared


def tuned_store(spark: SparkSession, data_dir: str) -> str:
    """Folder of the models that ``run_tune_classifier`` has chosen for ``data_dir``."""
    return model_store(spark, data_dir) + "-tuned"


def retrained_store(spark: SparkSession, table: str) -> str:
    """Folder of the models that ``run_retrain_from_flights`` has fitted for the catalog table ``table``."""
    return f"{scratch_root(spark)}/models/{table}"


def run_backtest_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all years but the latest and compare predictions with that year's flights, per month."""
    return backtest_latest_year(exploration.flights(spark, data_dir))


def run_retrain_from_flights(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Whole training run: catalog table, prepared CSV folder, model and hold-out report.

    The flights of ``data_dir`` are loaded into the catalog table ``table`` (a new name unless
    given), prepared from there, and the model is trained on what was written. Prepared rows have
    no line numbers, so the split goes by their content; equal rows fall on the same side. Run again
    with the same name to retrain: the name then stands for the newest flights. Scoring jobs use the
    model when given the folder of ``retrained_store``.
    """
    table = preparation.load_flight_table(spark, data_dir, table)
    preparation.run_prepare_training_set(spark, table)
    rows = drop_incomplete(preparation.current_training_set(spark, table), TRAINING_COLUMNS)
    content = F.concat_ws(",", *(F.col(c).cast("string") for c in TRAINING_COLUMNS))
    split = rows.withColumn("is_test", hash_below(dataset.SPLIT_PREFIX, content, dataset.TEST_FRACTION))
    return train_and_report(spark, split, retrained_store(spark, table))


def run_load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    use_prebuilt: bool | None = None,
    prebuilt_path: str | None = None,
) -> DataFrame:
    """Install a prebuilt model when the deployment switch says so, else run the training job.

    The switch and the prebuilt model's folder come from the arguments or from the session
    settings ``flightops.model.usePrebuilt`` (``yes``) and ``flightops.model.prebuiltPath``.
    Returns the hold-out report of the installed model.
    """
    if use_prebuilt is None:
        use_prebuilt = spark.conf.get("flightops.model.usePrebuilt", "no") == "yes"
    prebuilt_path = prebuilt_path or spark.conf.get("flightops.model.prebuiltPath", None)
    if use_prebuilt:
        if not prebuilt_path or not path_exists(spark, f"{prebuilt_path}/metadata"):
            raise FileNotFoundError(f"no prebuilt model at {prebuilt_path}")
        model = CancellationModel.load(prebuilt_path)
        save_version(spark, model, model_store(spark, data_dir))
        rows = split_rows(spark, data_dir)
        return evaluation.classification_report(model.predict(rows.where(F.col("is_test"))))
    return run_train_cancellation_model(spark, data_dir)
