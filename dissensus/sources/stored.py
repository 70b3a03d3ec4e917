"""Read tables written by upstream jobs, detecting the file format automatically."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dissensus.sources import filesystem, schemas
from dissensus.sources.csv_tables import read_csv
from dissensus.sources.tables import read_table


def read_stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV or Parquet based on the file extension. A table with no data files is read as empty."""
    data_file = filesystem.find_data_file(spark, path)
    if data_file is None or data_file.endswith(".csv"):
        return read_csv(spark, path, schema)
    return read_table(spark, path, schema).select(*schema.names)


@dataclass(frozen=True)
class StageTableReader:
    """Reads stage tables from the output directory of upstream jobs."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_stored_table(self.spark, f"{self.folder}/{name}", schema)

    def features(self) -> DataFrame:
        return self._read("comment_features", schemas.COMMENT_FEATURES_SCHEMA)

    def vectors(self) -> DataFrame:
        return self._read("community_vectors", schemas.COMMUNITY_VECTORS_SCHEMA)

    def sweep(self) -> DataFrame:
        """Read the cluster assignments for every k in the sweep."""
        return self._read(
            "community_clusters", schemas.INPUT_SCHEMAS["community_clusters"]
        )

    def scores(self) -> DataFrame:
        """Read the silhouette score for each k, with the best k flagged."""
        return self._read("silhouette_scores", schemas.SILHOUETTE_SCORES_SCHEMA)

    def labels(self) -> DataFrame:
        """Read the cluster assignments for the selected values of k."""
        return self._read("cluster_labels", schemas.INPUT_SCHEMAS["community_clusters"])

    def labelled(self) -> DataFrame:
        return self._read("labelled_comments", schemas.LABELLED_COMMENTS_SCHEMA)

    def profiles(self) -> DataFrame:
        return self._read("cluster_profiles", schemas.CLUSTER_PROFILES_SCHEMA)
