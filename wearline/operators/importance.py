"""Compare and combine feature importance scores.

Every function takes scores as rows of (run_id, method_name, feature, score), with one non-null
score per run, method and feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.scalar import ascii_lower
from wearline.operators.groups import join_groups, top_per_group
from wearline.operators.ranking import (
    compute_spearman_correlation,
    with_running_aggregates,
)
from wearline.operators.running import (
    GROUP_SIZE,
    POSITION,
    WindowFrame,
    RunningAggregate,
)
from wearline.session import materialize

TOP_FEATURES = 10

# A feature is assigned to the first category with a keyword that occurs in its name.
CATEGORY_KEYWORDS = {
    "sensor_measurements": ("sensor",),
    "operational_settings": ("opset", "setting"),
    "temporal_features": ("cycle", "time"),
    "statistical_features": ("mean", "std", "rolling"),
    "domain_features": ("health", "degradation"),
}
DEFAULT_CATEGORY = "sensor_measurements"

# Rank correlation thresholds above which agreement between two methods is rated high or medium.
HIGH_AGREEMENT_THRESHOLD = 0.7
MEDIUM_AGREEMENT_THRESHOLD = 0.4


def select_top_features(scores: DataFrame, k: int) -> DataFrame:
    """Return the top `k` scores per run and method, ranked in `place`. Ties are broken by feature name."""
    return top_per_group(
        scores, ["run_id", "method_name"], ["score DESC", "feature"], k
    )


def combine_importance_scores(
    scores: DataFrame, tie_break: str = "feature"
) -> DataFrame:
    """Average each feature's score over the methods that scored it, and rank the features within each run.

    `is_top` flags the top ten, and `is_dominant` flags those above the run's mean. Ties are broken by
    the SQL expression `tie_break`.
    """
    combined = scores.groupBy("run_id", "feature").agg(
        F.expr("int(count(*)) AS n_methods"), F.avg("score").alias("combined_score")
    )
    run_aggregates = {
        "position": POSITION,
        "n_features": GROUP_SIZE,
        "total": RunningAggregate("sum", "combined_score", WindowFrame.WHOLE),
        "lowest": RunningAggregate("min", "combined_score", WindowFrame.WHOLE),
    }
    ranked = with_running_aggregates(
        combined,
        ["run_id"],
        [F.desc("combined_score"), F.expr(tie_break)],
        run_aggregates,
    )
    return ranked.selectExpr(
        *combined.columns,
        "int(position + 1) AS place",
        f"position < {TOP_FEATURES} AS is_top",
        # Clamp the mean to the minimum: floating-point error can put the mean of equal scores just below them.
        "combined_score > greatest(total / n_features, lowest) AS is_dominant",
    )


def categorize_features(scores: DataFrame) -> DataFrame:
    """Assign a `category` to each run's features by matching keywords in their names."""
    when_clauses = " ".join(
        f"WHEN name RLIKE '{'|'.join(keywords)}' THEN '{category}'"
        for category, keywords in CATEGORY_KEYWORDS.items()
    )
    return (
        scores.select("run_id", "feature")
        .distinct()
        .selectExpr("*", f"{ascii_lower('feature')} AS name")
        .selectExpr(
            "run_id",
            "feature",
            f"CASE {when_clauses} ELSE '{DEFAULT_CATEGORY}' END AS category",
        )
    )


def find_consistent_features(scores: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """Return the features ranked in the top `k` by every method in their run."""
    method_counts = scores.groupBy("run_id").agg(
        F.expr("int(count(DISTINCT method_name)) AS n_methods")
    )
    top_k_counts = (
        select_top_features(scores, k)
        .groupBy("run_id", "feature")
        .agg(F.expr("int(count(*)) AS n_methods"))
    )
    consistent = join_groups(
        top_k_counts, method_counts, ["run_id", "n_methods"], "left_semi"
    )
    return consistent.select("run_id", "feature", "n_methods")


def compute_method_agreement(
    scores: DataFrame, order_col: str = "score_id"
) -> DataFrame:
    """Measure how closely each run's first two methods, ordered by `order_col`, agree on the feature ranking.

    The Spearman correlation is computed over all features in the run, treating missing scores as 0.
    A run with only one method gets a correlation of 1.
    """
    methods = scores.groupBy("run_id", "method_name").agg(
        F.min(order_col).alias("logged_first")
    )
    method_pairs = (
        top_per_group(methods, ["run_id"], ["logged_first", "method_name"], 2)
        .groupBy("run_id")
        .agg(
            F.expr("max(if(place = 1, method_name, NULL)) AS first_method"),
            F.expr("max(if(place = 2, method_name, NULL)) AS second_method"),
        )
    )
    paired_scores = materialize(
        join_groups(scores, method_pairs, ["run_id"])
        .groupBy(*method_pairs.columns, "feature")
        .agg(
            F.expr(
                "coalesce(max(if(method_name = first_method, score, NULL)), 0D) AS x"
            ),
            F.expr(
                "coalesce(max(if(method_name = second_method, score, NULL)), 0D) AS y"
            ),
        )
    )
    runs = paired_scores.groupBy(method_pairs.columns).agg(
        F.expr("int(count(*)) AS n_features")
    )
    correlations = compute_spearman_correlation(
        paired_scores, ["run_id"], "x", "y", "spearman"
    )
    return runs.join(correlations, "run_id").selectExpr(
        *runs.columns,
        "if(second_method IS NULL, 1D, spearman) AS rank_correlation",
        f"""CASE WHEN round(rank_correlation, 9) > {HIGH_AGREEMENT_THRESHOLD}D THEN 'high'
                 WHEN round(rank_correlation, 9) > {MEDIUM_AGREEMENT_THRESHOLD}D THEN 'medium'
                 ELSE 'low' END AS agreement""",
    )
