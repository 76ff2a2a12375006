"""Jobs that explain a saved model's predictions on the test engines.

`model_name` is a name in the `saved_models` table, the name of a registered external model, or the path of a
model written by a training job. Non-differentiable models, such as random forests, use central differences.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.columns import CYCLE_KEYS, INPUT_COLUMNS, MODEL_KEYS, SENSOR_COLUMNS
from wearline.functions.scalar import column_names_literal
from wearline.models import explain, shapley
from wearline.models.base import PERTURBATION_STEP, FitTask, Model
from wearline.models.dense import DenseModel, read_saved_models
from wearline.models.families import find_array_model, find_model, make_learner
from wearline.models.permutation import compute_permutation_importance
from wearline.models.tree_shapley import attribute_exactly
from wearline.models.trees import TreeEnsemble
from wearline.models.validation import prepare_training_data
from wearline.models.window_set import WindowSet, WindowShape, diff_input_name
from wearline.operators import errors, importance
from wearline.operators.ranking import with_row_number
from wearline.session import run_concurrently, materialize, create_small_df
from wearline.sources.store import JobOutput
from wearline.sources.tables import read_fleet

# The default input features plus each sensor's lag-1 and lag-2 differences.
WIDE_INPUTS = (
    *INPUT_COLUMNS,
    *(diff_input_name(sensor, lag) for sensor in SENSOR_COLUMNS for lag in (1, 2)),
)

_ATTRIBUTIONS = (
    "dataset_id bigint, engine_id bigint, cycle_no bigint, feature string, "
    "y_pred double, base_value double, shapley_value double"
)


def _fit_and_save_forest(
    output: JobOutput, data_dir: str, name: str, shape: WindowShape
) -> dict[str, str]:
    """Fit and save a random forest on all training windows. Return `{name: path}`, or `{}` if there are none."""
    train_windows, scaler = prepare_training_data(
        read_fleet(output.spark, data_dir, "train"), shape=shape
    )
    (model,) = make_learner("random_forest").fit(train_windows, [FitTask((0,), scaler)])
    if model is None:
        return {}
    model.save(output.spark, output.path_of(f"{name}/model"))
    return {name: output.path_of(f"{name}/model")}


def _union_by_model(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("model_name"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _load_model_and_windows(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[Model, WindowSet]:
    model = find_model(spark, data_dir, model_name)
    return model, WindowSet.cut(read_fleet(spark, data_dir, "test"), model.shape)


def gradient_importance(
    spark: SparkSession, data_dir: str, model_names: Sequence[str] = ()
) -> DataFrame:
    """Rank each saved model's features by how sensitive its predictions are to them.

    `model_names` selects the models and defaults to all models in `saved_models`.
    """
    models = {name: find_model(spark, data_dir, name) for name in model_names}
    models = models or {
        model.model_name: model for model in read_saved_models(spark, data_dir)
    }
    test_fleet = read_fleet(spark, data_dir, "test")

    def rank_for_shape(shape: WindowShape) -> DataFrame:
        matching_models = {
            name: model for name, model in models.items() if model.shape == shape
        }
        return explain.rank_inputs(
            explain.input_sensitivity(
                WindowSet.cut(test_fleet, shape), matching_models
            ),
            shape.inputs,
            MODEL_KEYS,
        )

    return reduce(
        DataFrame.unionByName,
        map(
            rank_for_shape,
            {model.shape for model in models.values()} or [WindowShape()],
        ),
    )


def timestep_importance(
    spark: SparkSession, data_dir: str, model_name: str = "net"
) -> DataFrame:
    """Compute a saved model's sensitivity to each time step of a window, per dataset."""
    model, windows = _load_model_and_windows(spark, data_dir, model_name)
    return explain.step_sensitivity(windows, model)


def prediction_explanations(
    spark: SparkSession, data_dir: str, model_name: str = "net"
) -> DataFrame:
    """Return the error, feature contributions and time step importance of every test prediction."""
    model, windows = _load_model_and_windows(spark, data_dir, model_name)
    return explain.explain_predictions(windows, model).drop("split")


def stored_model_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "net",
    nudge: float = PERTURBATION_STEP,
) -> DataFrame:
    """Explain every test prediction of a saved model of any family using central differences, without refitting.

    Sensitivity is the absolute slope of the prediction when a scaled value is perturbed by plus and minus
    `nudge`. Writes `analyses` (returned) and the mean sensitivities as `input_sensitivity` and `step_sensitivity`.
    """
    output = JobOutput(spark, output_dir, "stored_model_sensitivity")
    model = find_model(spark, data_dir, model_name)
    windows = WindowSet.cut(read_fleet(spark, data_dir, "test"), model.shape)
    analyses_df = output.save(
        "analyses", explain.explain_predictions(windows, model, nudge), dictionary=False
    )

    def average_by_position(column: str, group_expr: str) -> DataFrame:
        exploded_df = analyses_df.selectExpr(f"posexplode({column}) AS (slot, value)")
        return exploded_df.groupBy(F.expr(group_expr)).agg(
            F.avg("value").alias("importance")
        )

    importance_df = average_by_position(
        "feature_contributions",
        f"{column_names_literal(model.shape.inputs)}[slot] AS feature",
    )
    output.save_all(
        input_sensitivity=explain.rank_inputs(importance_df, model.shape.inputs),
        step_sensitivity=average_by_position("step_importance", "slot AS step_no"),
    )
    return analyses_df.drop("split")


def trained_model_explanation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_names: Sequence[str] = ("net", "linear"),
    nudge: float = PERTURBATION_STEP,
) -> DataFrame:
    """Train and save a random forest, then explain it and the given saved models using central differences.

    Writes the `stored_model_sensitivity` tables to one directory per model. The `tree_ensemble` directory also
    holds its `model` and full `explanation_report` (as `report`), and is omitted if there are no training windows.
    """
    output = JobOutput(spark, output_dir, "trained_model_explanation")
    trained_paths = _fit_and_save_forest(
        output, data_dir, "tree_ensemble", WindowShape()
    )
    model_refs = trained_paths | {name: name for name in model_names}
    sensitivity_tasks = (
        partial(
            stored_model_sensitivity,
            spark,
            data_dir,
            output.path_of(name),
            model_ref,
            nudge,
        )
        for name, model_ref in model_refs.items()
    )
    report_tasks = (
        partial(
            explanation_report,
            spark,
            data_dir,
            output.path_of(f"{name}/report"),
            model_path,
            nudge=nudge,
        )
        for name, model_path in trained_paths.items()
    )
    analyses_by_model = dict(
        zip(
            model_refs,
            run_concurrently(spark, *sensitivity_tasks, *report_tasks),
            strict=False,
        )
    )
    return _union_by_model(analyses_by_model).drop("residual", "absolute_error")


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "net",
    repeats: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Measure how much a saved model's error increases when each feature is permuted."""
    model, windows = _load_model_and_windows(spark, data_dir, model_name)
    return explain.rank_inputs(
        compute_permutation_importance(windows, model, repeats, seed),
        model.shape.inputs,
    )


def shap_importance_linear(
    spark: SparkSession, data_dir: str, model_name: str = "linear"
) -> DataFrame:
    """Rank the features of a saved linear model by their mean absolute Shapley value."""
    model, windows = _load_model_and_windows(spark, data_dir, model_name)
    if not (isinstance(model, DenseModel) and model.activation == "identity"):
        raise ValueError(
            f"Model {model_name!r} is not linear; use shapley_values_sampled"
        )
    return explain.rank_inputs(
        explain.linear_shapley_importance(windows.materialized(), model),
        model.shape.inputs,
    )


def shapley_values_sampled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "net",
    n_windows: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Compute per-feature Shapley values for a random sample of predictions.

    Writes `shapley_importance`, the mean absolute Shapley value of each feature.
    """
    model, windows = _load_model_and_windows(spark, data_dir, model_name)
    shapley_df = materialize(
        explain.shapley_values(windows.materialized(), model, n_windows, seed)
    )
    output = JobOutput(spark, output_dir, "shapley_values_sampled")
    output.save_all(shapley_importance=_compute_shapley_importance(shapley_df, model))
    return shapley_df.drop("split")


def _compute_shapley_importance(values: DataFrame, model: Model) -> DataFrame:
    importance_df = values.groupBy("feature").agg(
        F.expr("avg(abs(shapley_value)) AS importance")
    )
    return explain.rank_inputs(importance_df, model.shape.inputs)


def stored_model_shapley(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Mapping[str, str] | None = None,
    n_windows: int = 100,
    seed: int = 42,
    tolerance: float = shapley.TOLERANCE,
) -> DataFrame:
    """Compute Shapley values against a background sample for saved models with any number of features.

    `models` maps display names to model names or paths, and defaults to `net`. All models explain the same random
    sample of test windows, which is also the background data for masked features. Writes `shapley_values`
    (returned), each with its `standard_error`, and their mean absolute values as `shapley_importance`.
    """
    output = JobOutput(spark, output_dir, "stored_model_shapley")
    test_fleet = read_fleet(spark, data_dir, "test")
    loaded_models = {
        name: find_model(spark, data_dir, model_ref)
        for name, model_ref in (models or {"net": "net"}).items()
    }
    windows_by_shape = {
        shape: WindowSet.cut(test_fleet, shape).materialized()
        for shape in {model.shape for model in loaded_models.values()}
    }
    sample_keys_df = materialize(
        shapley.sample_window_keys(windows_by_shape.values(), n_windows, seed)
    )

    def explain_model(model: Model) -> DataFrame:
        sample = windows_by_shape[model.shape].at(sample_keys_df).materialized()
        return materialize(
            shapley.compute_attributions(
                sample.spread(), model, shapley.background_of(sample), seed, tolerance
            )
        )

    shapley_by_model = dict(
        zip(
            loaded_models,
            run_concurrently(
                spark, *(partial(explain_model, m) for m in loaded_models.values())
            ),
            strict=True,
        )
    )
    importance_by_model = {
        name: _compute_shapley_importance(shapley_by_model[name], model)
        for name, model in loaded_models.items()
    }
    output.save_all(
        shapley_values=_union_by_model(shapley_by_model).drop("split"),
        shapley_importance=_union_by_model(importance_by_model),
    )
    return output.table("shapley_values").read()


def wide_model_shapley(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inputs: Sequence[str] = WIDE_INPUTS,
    model_names: Sequence[str] = ("net",),
    n_windows: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Train and save a random forest (31 features by default), then compute Shapley values for it and `model_names`.

    Writes `wide_trees/model` (omitted if there are no training windows) and the `stored_model_shapley` tables.
    """
    output = JobOutput(spark, output_dir, "wide_model_shapley")
    trained_paths = _fit_and_save_forest(
        output, data_dir, "wide_trees", WindowShape(inputs=tuple(inputs))
    )
    model_refs = {name: name for name in model_names} | trained_paths
    return stored_model_shapley(
        spark, data_dir, output.path, model_refs, n_windows, seed
    ).drop("standard_error")


def tree_shapley_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Compute exact Shapley values for every test prediction of a saved tree ensemble.

    All training windows are used as background data, so the values have no sampling error and can be audited
    per window. If `model_name` is omitted, a random forest is first trained on 31 features and saved as
    `wide_trees/model`; in that case the result is empty if there are no training windows.
    Writes `shapley_values` (returned) and each feature's mean absolute value as `shapley_importance`.
    """
    output = JobOutput(spark, output_dir, "tree_shapley_values")
    if model_name is None:
        model_name = _fit_and_save_forest(
            output, data_dir, "wide_trees", WindowShape(inputs=WIDE_INPUTS)
        ).get("wide_trees")
    if model_name is None:
        output.save_all(
            shapley_importance=create_small_df(
                spark, [], "feature string, importance double, place int"
            )
        )
        return output.save("shapley_values", create_small_df(spark, [], _ATTRIBUTIONS))
    model = find_array_model(spark, data_dir, model_name)
    if not isinstance(model, TreeEnsemble):
        raise ValueError(
            f"Model {model_name!r} is not made of trees; use stored_model_shapley"
        )
    test_windows, train_windows = (
        WindowSet.cut(read_fleet(spark, data_dir, split), model.shape)
        for split in ("test", "train")
    )
    shapley_df = output.save(
        "shapley_values",
        attribute_exactly(test_windows, model, train_windows).drop("split"),
    )
    output.save_all(shapley_importance=_compute_shapley_importance(shapley_df, model))
    return shapley_df


def explanation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "net",
    sample_indices: Sequence[int] = range(5),
    nudge: float | None = None,
) -> DataFrame:
    """Build a model's full explanation report and return its combined feature ranking.

    Writes the feature tables `feature_importance` (returned), `top_features`, `feature_categories`,
    `method_agreement` and `consistent_features`, and the error tables `model_behavior`, `calibration_bins`,
    `failure_modes` and `sample_analyses` (for the windows at `sample_indices`, zero-based in key order).
    If `nudge` is set, central differences replace analytic gradients for any model.
    """
    output = JobOutput(spark, output_dir, "explanation_report")
    model, windows = _load_model_and_windows(spark, data_dir, model_name)
    windows = windows.materialized()

    def write_feature_report() -> None:
        gradients_df = explain.input_sensitivity(windows, {model_name: model}, nudge)
        wide_scores_df = materialize(
            gradients_df.selectExpr("feature", "importance AS gradient_score").join(
                compute_permutation_importance(windows, model).selectExpr(
                    "feature", "importance AS permutation_score"
                ),
                "feature",
            )
        )
        unpivot_expr = "stack(2, 1, 'permutation', permutation_score, 2, 'gradient', gradient_score)"
        scores_df = wide_scores_df.selectExpr(
            "0 AS run_id",
            "feature",
            f"{unpivot_expr} AS (score_id, method_name, score)",
        )
        combined_df = importance.combine_importance_scores(
            scores_df, explain.input_order_sql(model.shape.inputs)
        ).drop("run_id", "n_methods")
        output.save_all(
            feature_importance=lambda: wide_scores_df.join(
                combined_df.drop("is_top"), "feature"
            ),
            top_features=lambda: combined_df.where("is_top").drop("is_top"),
            feature_categories=lambda: importance.categorize_features(scores_df).drop(
                "run_id"
            ),
            method_agreement=lambda: importance.compute_method_agreement(
                scores_df
            ).drop("run_id"),
            consistent_features=lambda: importance.find_consistent_features(
                scores_df
            ).drop("run_id"),
        )

    def analyze_samples() -> DataFrame:
        numbered_df = with_row_number(windows.keys().select(CYCLE_KEYS), [], CYCLE_KEYS)
        return explain.analyze_predictions(
            windows,
            model,
            numbered_df.where((F.col("place") - 1).isin(list(sample_indices))),
            nudge,
        )

    def write_error_report() -> None:
        scored_df = materialize(
            model.score(windows).withColumn("model_name", F.lit(model_name))
        )
        bins_df = output.save(
            "calibration_bins", errors.compute_calibration(scored_df, MODEL_KEYS)
        )
        output.save_all(
            sample_analyses=analyze_samples,
            model_behavior=errors.summarize_error_behavior(
                scored_df, MODEL_KEYS, bins_df
            ),
            failure_modes=lambda: errors.find_large_errors(scored_df, MODEL_KEYS),
        )

    run_concurrently(spark, write_feature_report, write_error_report)
    return output.table("feature_importance").read()
