"""Schema definitions for input tables and the intermediate tables passed between stages."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dissensus.defaults import FEATURES, MODELS, VECTOR_COLUMNS
from dissensus.taxonomy import DEFAULT_TAXONOMY, Taxonomy

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()

# Maps each declared type to the other stored types that convert to it losslessly on read.
_COMPATIBLE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def validate_schema(
    actual_schema: StructType, expected_schema: StructType, table_name: str
) -> None:
    """Validate a schema, raising a single SchemaError that lists all missing columns and type mismatches."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] not in (
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        ):
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(
            f"{table_name} does not match its declared schema: {'; '.join(errors)}"
        )


METADATA_TYPES = {
    "seq": BIGINT,
    "text": STRING,
    "id": STRING,
    "author": STRING,
    "subreddit": STRING,
    "link_id": STRING,
    "parent_id": STRING,
    "created_utc": TimestampNTZType(),
    "rater_id": BIGINT,
    "example_very_unclear": BOOLEAN,
}
FEATURE_TYPES = dict.fromkeys(FEATURES, DOUBLE) | {
    "multi_label_count": INT,
    "example_very_unclear": BOOLEAN,
}
AGGREGATE_TYPES = dict.fromkeys(
    ("any_mask", "all_mask", "row_count", "unclear_rows"), BIGINT
)


def build_annotation_schema(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> StructType:
    """Build the schema for one rater's annotation of one comment: metadata columns plus a flag per label."""
    return build_schema(**METADATA_TYPES, **dict.fromkeys(taxonomy.labels, INT))


def _build_feature_stage_schema(*features: str) -> StructType:
    return build_schema(
        comment_id=STRING, **{name: FEATURE_TYPES[name] for name in features}
    )


INPUT_SCHEMAS = {
    "annotations": build_annotation_schema(),
    "community_clusters": build_schema(subreddit=STRING, k=INT, cluster=INT),
    "holdout_labels": build_schema(comment_id=STRING, k=INT, cluster=INT),
    "model_predictions": build_schema(
        comment_id=STRING, k=INT, model=STRING, cluster=INT
    ),
    "fold_predictions": build_schema(
        comment_id=STRING,
        k=INT,
        fold=INT,
        cluster=INT,
        **{f"pred_{name}": INT for name in MODELS},
    ),
    "metric_reports": build_schema(run_id=BIGINT, k=INT, body=STRING),
    "sweep_members": build_schema(run_id=BIGINT, subreddit=STRING),
    "sweep_lists": build_schema(run_id=BIGINT, k=INT, cluster_labels=STRING),
}

# The three partial feature tables, which can be computed independently and merged later.
FEATURE_STAGE_SCHEMAS = {
    "comment_entropy_valence": _build_feature_stage_schema(
        "emotional_entropy", "valence_mixing"
    ),
    "comment_label_counts": _build_feature_stage_schema(
        "multi_label_count", "example_very_unclear", "unclear_fraction"
    ),
    "comment_disagreement": _build_feature_stage_schema("annotator_disagreement_score"),
}
COMMENT_FEATURES_SCHEMA = build_schema(
    comment_id=STRING, **FEATURE_TYPES, subreddit=STRING
)
COMMUNITY_VECTORS_SCHEMA = build_schema(
    subreddit=STRING, **dict.fromkeys(VECTOR_COLUMNS, DOUBLE), comment_count=BIGINT
)
SILHOUETTE_SCORES_SCHEMA = build_schema(
    k=INT, silhouette=DOUBLE, is_best=BOOLEAN, is_estimate=BOOLEAN
)
CLUSTER_PROFILES_SCHEMA = build_schema(
    k=INT,
    cluster=INT,
    feature=STRING,
    comments=BIGINT,
    **dict.fromkeys(("centroid", "overall_mean", "overall_std", "z"), DOUBLE),
    weak=BOOLEAN,
)
LABELLED_COMMENTS_SCHEMA = build_schema(
    k=INT, comment_id=STRING, **FEATURE_TYPES, subreddit=STRING, cluster=INT
)
PREDICTIONS_SCHEMA = build_schema(
    k=INT, model=STRING, comment_id=STRING, actual=INT, predicted=INT
)
EXPERIMENT_PREDICTIONS_SCHEMA = build_schema(
    k=INT, model=STRING, comment_id=STRING, subreddit=STRING, actual=INT, predicted=INT
)
