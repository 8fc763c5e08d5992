from pyspark.ml.feature import SQLTransformer
from dialworth.learners.base import sort_partitions_by_features


def test_streaming_dataframe_is_not_sorted(spark):
    stream_df = spark.readStream.format("rate").load()
    assert sort_partitions_by_features(stream_df, ["value"]) is stream_df


def make_row_numbering_model() -> SQLTransformer:
    """Return a stub regressor whose predictions reflect the scoring order within each partition."""
    return SQLTransformer(
        statement="SELECT *, double(monotonically_increasing_id()) AS prediction FROM __THIS__"
    )
