"""Default columns and settings for the study."""

SEED = 42

# The six complexity features of a comment.
FEATURES = (
    "emotional_entropy",
    "valence_mixing",
    "multi_label_count",
    "example_very_unclear",
    "unclear_fraction",
    "annotator_disagreement_score",
)
# Classifiers and cluster profiles use the unclear flag but not the unclear fraction.
PREDICTORS = tuple(name for name in FEATURES if name != "unclear_fraction")

# Communities are clustered on five summary statistics per feature.
STATISTICS = ("mean", "std", "median", "min", "max")
VECTOR_COLUMNS = tuple(
    f"{name}_{statistic}" for name in FEATURES for statistic in STATISTICS
)

# Cluster counts (k) to sweep, always publish, label comments with, and train classifiers on.
SWEEP_KS = tuple(range(2, 16))
PUBLISHED_KS = (3, 4, 5)
LABELLED_KS = (2, 3, 4, 5)
STUDY_KS = (3, 4)
MAIN_K = 4

MODELS = (
    "logistic_regression",
    "random_forest",
    "boosted_trees_deep",
    "boosted_trees_light",
)
METRICS = (
    "accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
)
