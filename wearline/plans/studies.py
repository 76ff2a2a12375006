"""Jobs that analyze experiment history: tuning trials, training logs and feature importance scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import importance, training_logs, trials
from wearline.operators.series import Series
from wearline.session import materialize
from wearline.sources.tables import read_epoch_logs, read_importance_scores, read_table


def _read_validation_losses(spark: SparkSession, data_dir: str) -> Series:
    losses = read_table(spark, data_dir, "epoch_logs").where("metric = 'val_loss'")
    return Series(losses, ["run_id"], "epoch_no", "log_id")


def search_space_sampling(
    spark: SparkSession, data_dir: str, n_trials: int = 50, seed: int = 42
) -> DataFrame:
    """Sample hyperparameters for new trials from each study's search space."""
    studies = (
        read_table(spark, data_dir, "tuning_trials")
        .select("study_id", "space_name")
        .distinct()
    )
    search_spaces = read_table(spark, data_dir, "search_spaces")
    return trials.draw_trials(studies, search_spaces, n_trials, seed).drop("kind")


def trial_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay successive halving on logged trials to see which would have survived each budget."""
    losses = _read_validation_losses(spark, data_dir).current()
    return trials.replay_halving(read_table(spark, data_dir, "tuning_trials"), losses)


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each study's trial counts, its best trial and that trial's hyperparameters."""
    report = trials.report_studies(read_table(spark, data_dir, "tuning_trials"))
    return report.select("*", "params.*").drop("params")


def optimization_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's running best objective by trial."""
    return trials.best_so_far(read_table(spark, data_dir, "tuning_trials"))


def trial_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for each study's parallel-coordinates plot of hyperparameters and objective."""
    return trials.parallel_coordinates(read_table(spark, data_dir, "tuning_trials"))


def run_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every training run by the final and best value of each logged metric."""
    return training_logs.summarize_runs(read_epoch_logs(spark, data_dir))


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build learning curves by pairing each training metric with its validation metric per epoch."""
    return training_logs.build_learning_curves(read_epoch_logs(spark, data_dir))


def early_stopping_points(
    spark: SparkSession,
    data_dir: str,
    patience: int = training_logs.EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Find where early stopping would end each logged run, and which epoch it would keep."""
    return training_logs.find_early_stopping_points(
        _read_validation_losses(spark, data_dir), patience
    )


def learning_rate_reductions(
    spark: SparkSession, data_dir: str, patience: int = training_logs.PLATEAU_PATIENCE
) -> DataFrame:
    """Find the epochs at which a reduce-on-plateau scheduler would halve each logged run's learning rate."""
    return training_logs.find_lr_reductions(
        _read_validation_losses(spark, data_dir), patience
    )


def top_importances(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top `k` features per run and method for the feature importance plot."""
    return importance.select_top_features(
        read_importance_scores(spark, data_dir), k
    ).drop("score_id")


def combined_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's importance scores across methods, and flag top and dominant features."""
    return importance.combine_importance_scores(read_importance_scores(spark, data_dir))


def feature_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run's scored features into five categories by name."""
    return importance.categorize_features(read_importance_scores(spark, data_dir))


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the first two importance methods of each run agree."""
    return importance.compute_method_agreement(
        materialize(read_importance_scores(spark, data_dir))
    )


def consistent_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the features ranked in the top ten by every importance method of a run."""
    return importance.find_consistent_features(
        materialize(read_importance_scores(spark, data_dir))
    )
