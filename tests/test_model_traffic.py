"""Test that training collects the final model to the driver once, regardless of pass and task counts."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbsignal.filesystem import Location
from curbsignal.jobs import training
from curbsignal.operators import classifiers, feature_blocks
from curbsignal.operators.linear_models import fit_linear_model, squared_hinge_loss
from curbsignal.plans import classification
from curbsignal.sources.folders import OutputFolder
from curbsignal.sources.schemas import REQUEST_EXPORTS
from curbsignal.streaming.folders import await_all
from curbsignal.streaming.replay import replay_table
from curbsignal.streaming.requests import PREDICTIONS, classify_exports
from tests.support import create_df

CLASSES, WORDS = 12, 1_500
MODEL_BYTES = CLASSES * (WORDS + 1) * 8


@pytest.fixture(scope="module")
def requests(spark):
    # Synthetic texts: every word occurs twice, mostly in different classes.
    word_ids = np.random.default_rng(4).permutation(2 * WORDS).reshape(300, -1) % WORDS
    texts = [
        " ".join("zq" + "".join("abcdefghij"[int(d)] for d in str(n)) for n in row)
        for row in word_ids
    ]
    rows = [
        (line_no, f"service {line_no % CLASSES}", text)
        for line_no, text in enumerate(texts)
    ]
    return create_df(spark, "line_no long, service_name string, full_text string", rows)


@pytest.fixture(scope="module")
def training_set(requests):
    documents_df = classification.with_request_terms(requests)
    return classifiers.TrainingSet.from_documents(documents_df, "service_name", WORDS)


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size of each Arrow table collected to the driver, as a multiple of the model size."""
    sizes, dataframe_cls = [], type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes / MODEL_BYTES)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


@pytest.fixture
def task_results(spark, tmp_path_factory):
    """Return a function that runs an action and reads each task's result size in bytes from the event log."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    def measure_result_sizes(action) -> list[int]:
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            action()
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        return [
            event["Task Metrics"]["Result Size"]
            for event in events
            if "Task Metrics" in event
        ]

    return measure_result_sizes


def test_fit_with_multiple_tasks_collects_only_final_model(
    training_set, collected, monkeypatch
):
    monkeypatch.setattr(feature_blocks, "_ROWS_PER_TASK", (100, 100))
    classifier = classifiers.train_logistic(training_set)
    assert classifier.model.coefficients.nbytes == MODEL_BYTES
    assert len(collected) > 5 and 1 < sum(collected) < 1.5


def test_spark_only_filesystem_produces_same_model(training_set, monkeypatch, caplog):
    baseline = classifiers.train_svm(training_set).model.coefficients
    assert "cannot open" not in caplog.text
    monkeypatch.setattr(Location, "qualified", lambda _: "unknown://store/scratch")
    assert np.array_equal(
        classifiers.train_svm(training_set).model.coefficients, baseline
    )
    assert "cannot open" in caplog.text


def test_retried_tasks_produce_same_model(training_set, monkeypatch):
    baseline = classifiers.train_logistic(training_set).model.coefficients
    run_pass = feature_blocks._sum_over

    def run_pass_twice(*args, **kwargs):
        first_result = run_pass(*args, **kwargs)
        run_pass(*args, **kwargs)
        return first_result

    monkeypatch.setattr(feature_blocks, "_sum_over", run_pass_twice)
    assert np.array_equal(
        classifiers.train_logistic(training_set).model.coefficients, baseline
    )


def test_long_fit_bounds_scratch_file_count_and_cleans_up(
    spark, training_set, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "solver arrays"
    file_counts = []
    run_pass = feature_blocks._sum_over

    def run_pass_spy(*args, **kwargs):
        file_counts.append(len(list(scratch_dir.glob("*.npy"))))
        return run_pass(*args, **kwargs)

    scratch_path = Location(spark, str(scratch_dir))
    monkeypatch.setattr(
        "curbsignal.operators.shared_arrays.scratch_folder", lambda *_: scratch_path
    )
    monkeypatch.setattr(feature_blocks, "_sum_over", run_pass_spy)
    features = feature_blocks.sparse_features("vector").alias("features")
    examples_df = training_set.examples.select(
        features, "label", F.lit(1.0).alias("weight")
    )
    fit_linear_model(
        examples_df,
        training_set.shape,
        squared_hinge_loss,
        max_iterations=15,
        tolerance=0,
    )
    assert len(file_counts) > 15 and max(file_counts) == 24 and not scratch_dir.exists()


def test_stream_collects_model_once_on_train_and_once_on_load(
    spark, requests, collected, tmp_path
):
    def train():
        return classification.train_service_classifier(
            requests.withColumn("split", F.lit("train")), []
        )

    # Synthetic export with a single record.
    header = "service_request_id,service_name,requested_datetime"
    record = "7,service 1,2020-01-02 03:04:05"
    schema = "line_no long, file_name string, header string, record string"
    exports_df = create_df(spark, schema, [(1, "day.csv", header, record)])
    stream, folder = replay_table(exports_df, REQUEST_EXPORTS, str(tmp_path))
    await_all(classify_exports(stream, train, folder))
    assert folder.appended_table(PREDICTIONS).count() == 1
    assert 2 < sum(collected) < 3


def test_classify_requests_job_collects_model_once(spark, requests, collected):
    result = training.classify_requests(requests, [], OutputFolder.in_scratch(spark))
    assert result.predictions.dropna(subset="predicted_service_name").count() == 300
    assert 0.9 < sum(collected) < 1.5


def test_balanced_fit_collected_size_barely_grows_with_iterations(
    training_set, collected
):
    classifiers.train_logistic(training_set, balanced=True, max_iterations=1)
    baseline_sizes = collected.copy()
    collected.clear()
    classifiers.train_logistic(training_set, balanced=True)
    assert len(collected) > len(baseline_sizes) and sum(collected) < 1.1 * sum(
        baseline_sizes
    )


def test_concurrently_trained_topic_models_are_each_collected_once(requests, collected):
    labeled_df = requests.withColumns(
        {"category": F.col("service_name"), "split": F.lit("train")}
    )
    names = [classification.LOGISTIC, classification.SVM]
    fitted = classification.train_topic_models(
        classification.with_request_terms(labeled_df), names
    )
    assert [fitted[name].model.coefficients.nbytes for name in names] == [
        MODEL_BYTES
    ] * 2
    assert 2 < sum(collected) < 3


def test_svm_collects_only_final_model(requests, training_set, collected):
    classifier = classifiers.train_svm(training_set)
    predictions_df = classification.predict_services(requests, classifier)
    assert predictions_df.filter("predicted_service_name = service_name").count() == 300
    assert len(collected) > 5 and 1 < sum(collected) < 1.5


def add_long_lineage(df):
    for num_partitions in range(2, 8):
        df = df.repartition(num_partitions, "line_no").filter(F.rand(1) >= 0)
    return df


def test_pass_returns_one_result_per_task_with_size_independent_of_lineage(
    spark, task_results, monkeypatch
):
    def measure_second_pass(df) -> list[int]:
        examples_df = df.select(
            feature_blocks.dense_features("line_no").alias("features")
        )
        with feature_blocks.passes_over(examples_df, 300) as sum_over_blocks:
            assert sum_over_blocks(lambda block: block.values.sum()) == sum(range(300))
            return task_results(
                lambda: sum_over_blocks(lambda block: block.values.sum())
            )

    monkeypatch.setattr(feature_blocks, "_ROWS_PER_TASK", (100, 100))
    df = spark.range(300).toDF("line_no")
    baseline_sizes = measure_second_pass(df)
    long_lineage_sizes = measure_second_pass(add_long_lineage(df))
    assert len(baseline_sizes) == len(long_lineage_sizes) == 3 + 1
    assert sum(long_lineage_sizes) < 1.1 * sum(baseline_sizes)


def test_failed_fit_cleans_up_checkpoint(spark):
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    examples_df = spark.range(9).select(
        feature_blocks.dense_features("id").alias("features")
    )
    with pytest.raises(InterruptedError), feature_blocks.passes_over(examples_df, 9):
        assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1
        raise InterruptedError
    assert set(checkpoint_dir.iterdir()) == existing_checkpoints


def test_fit_on_spark_only_filesystem_does_not_collect_gradients(
    training_set, task_results, monkeypatch
):
    models = []

    def fit():
        models.append(
            classifiers.train_logistic(
                training_set, balanced=True, max_iterations=3
            ).model
        )

    monkeypatch.setattr(feature_blocks, "_ROWS_PER_TASK", (100, 100))
    monkeypatch.setattr(feature_blocks, "_FAN_IN", 2)
    fit()
    monkeypatch.setattr(Location, "qualified", lambda _: "unknown://store/scratch")
    assert sum(size > MODEL_BYTES / 4 for size in task_results(fit)) == 1
    assert np.array_equal(*(model.coefficients for model in models))


@pytest.fixture
def cost_of_a_pass(training_set, task_results, collected, monkeypatch):
    """Return a function measuring the task result count and bytes added by each extra pass of a three-task fit."""

    def measure_pass_cost(train_fn, **kwargs) -> np.ndarray:
        def measure_fit(iterations: int) -> np.ndarray:
            collected.clear()
            sizes = task_results(
                lambda: train_fn(training_set, max_iterations=iterations, **kwargs)
            )
            return np.array([len(collected), len(sizes), sum(sizes)])

        delta = measure_fit(3) - measure_fit(1)
        return delta[1:] / delta[0]

    monkeypatch.setattr(feature_blocks, "_ROWS_PER_TASK", (100, 100))
    return measure_pass_cost


def test_balanced_fit_runs_each_task_once_per_pass(cost_of_a_pass):
    result_count, _ = cost_of_a_pass(classifiers.train_logistic, balanced=True)
    assert result_count == 3 + 1


def test_random_forest_task_result_size_is_independent_of_lineage(
    training_set, task_results
):
    forests = []

    def measure_last_level(examples_df) -> int:
        dataset = classifiers.TrainingSet(
            training_set.vectorizer, training_set.class_sizes, examples_df
        )
        sizes = task_results(
            lambda: forests.append(
                classifiers.train_forest(dataset, trees=2, max_depth=3)
            )
        )
        return sum(sizes[-2:])

    assert measure_last_level(
        add_long_lineage(training_set.examples)
    ) < 1.1 * measure_last_level(training_set.examples)
    assert forests[0].model.featureImportances == forests[1].model.featureImportances


def test_svm_pass_returns_only_a_few_kilobytes_per_task(cost_of_a_pass):
    _, result_bytes = cost_of_a_pass(classifiers.train_svm)
    assert 0 < result_bytes < (3 + 1) * 5_000
