"""Preprocess raw listings into training datasets and features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth import presets
from dialworth.features.encoding import LevelEncoder, LevelEncoderModel
from dialworth.features.imputers import (
    ConstantImputer,
    GroupMedianImputer,
    MedianImputer,
)
from dialworth.features.scaling import (
    NumericFeatureAssembler,
    Standardizer,
    scaled_name,
)
from dialworth.functions.columns import col
from dialworth.functions.splits import TEST, TRAIN, split_side
from dialworth.functions.targets import log_target
from dialworth.operators.fill import fill_constant
from dialworth.operators.gaps import missing_summary
from dialworth.operators.quantiles import group_median
from dialworth.operators.rules import drop_violations
from dialworth.operators.shape import (
    create_column_names_df,
    select_by_type,
    select_features,
    ensure_min_partitions,
)
from dialworth.schemas import FEATURES, KEY, LABEL, MEASURES, PRICE, TEXT_FEATURES
from dialworth.session import run_concurrently
from dialworth.sources.published import publish_tables
from dialworth.sources.scratch import ScratchTable, materialize

SCALED_MEASURES = tuple(scaled_name(name) for name in MEASURES)


def filter_plausible_listings(listings: DataFrame) -> DataFrame:
    """Keep listings whose diameter and weight are each missing or in range for their gender."""
    return drop_violations(listings, presets.PLAUSIBILITY_RULES)


def with_split(listings: DataFrame) -> DataFrame:
    """Add a ``split`` column with the 80/20 train/test assignment shared by all models."""
    return listings.withColumn("split", split_side(col(KEY)))


def _impute_and_label(
    listings: DataFrame, group_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    imputed = GroupMedianImputer(group_keys).fit(listings).transform(listings)
    return imputed.withColumns(
        {
            "price_filled": col(f"{PRICE}_source").eqNullSafe("group"),
            LABEL: log_target(col(PRICE)),
        }
    )


def impute_listing_prices(listings: DataFrame) -> DataFrame:
    """Keep plausible listings, impute missing prices from comparables and add the log price."""
    return _impute_and_label(filter_plausible_listings(listings), presets.PRICE_GROUPS)


def summarize_price_segments(listings: DataFrame) -> DataFrame:
    """Summarize :func:`impute_listing_prices` by segment: count, imputed count and median price."""
    segment = presets.RESEARCH_SEGMENTS.label(col(PRICE))
    segmented = impute_listing_prices(listings).withColumn("price_segment", segment)
    # One row per segment, so this is always small enough to broadcast.
    imputed_counts = segmented.groupBy("price_segment").agg(
        F.count_if("price_filled").alias("n_filled")
    )
    return (
        group_median(segmented, ["price_segment"], PRICE)
        .join(F.broadcast(imputed_counts), "price_segment")
        .selectExpr(
            "price_segment",
            "n_values AS n_listings",
            "n_filled",
            "median AS median_price",
        )
    )


def research_table(listings: DataFrame) -> DataFrame:
    """Return imputed plausible listings for analysis, replacing price with its log and segment."""
    imputed = _impute_and_label(
        filter_plausible_listings(listings),
        presets.MEASURE_GROUPS | presets.PRICE_GROUPS,
    )
    segment = presets.RESEARCH_SEGMENTS.label(col(PRICE))
    return fill_constant(imputed, presets.TEXT_FILL_DEFAULTS).select(
        KEY, *FEATURES, "price_filled", LABEL, segment.alias("price_segment")
    )


def publish_research_table(listings: DataFrame, location: str) -> None:
    """Publish ``research_table`` and its pre-imputation missing-value summary, ``missing``."""
    tables = {
        "missing": missing_summary(filter_plausible_listings(listings)),
        "research_table": research_table(listings),
    }
    publish_tables(listings.sparkSession, tables, location)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled ``rows`` with raw features, and a one-row ``counts`` summary of missing labels."""

    rows: DataFrame
    counts: DataFrame


def training_set(listings: DataFrame) -> TrainingSet:
    """Build the production training set, excluding price-derived features to avoid leakage."""
    imputed = impute_listing_prices(listings)
    has_label = col(LABEL).isNotNull()
    features = select_features(
        imputed, KEY, LABEL, drop=[PRICE, f"{PRICE}_source", "price_filled"]
    )
    rows = with_split(
        imputed.filter(has_label).select(*features.columns, "price_filled")
    )
    counts = imputed.agg(
        F.count("*").alias("n_plausible"),
        F.count_if("price_filled").alias("n_price_filled"),
        F.count_if(~has_label).alias("n_unlabelled"),
    )
    return TrainingSet(rows, counts)


def publish_training_set(listings: DataFrame, location: str) -> None:
    """Publish the rows of :func:`training_set` as ``training_set``, along with its ``counts``."""
    dataset = training_set(listings)
    tables = {"training_set": dataset.rows, "counts": dataset.counts}
    publish_tables(listings.sparkSession, tables, location)


def publish_dummies(listings: DataFrame, location: str) -> None:
    """Publish dummy-encoded listings as ``dummies`` and the slot-to-name map as ``indicators``."""
    text_df = select_by_type(listings, "text")
    encoder = LevelEncoder.dummies(text_df.columns).fit(text_df)
    dummies = encoder.transform(listings).select(
        KEY,
        F.lit(encoder.n_slots).alias("n_indicators"),
        encoder.hot_names().alias("hot_names"),
    )
    tables = {"dummies": dummies, "indicators": encoder.indicators().orderBy("slot")}
    publish_tables(listings.sparkSession, tables, location)


def _measure_stages() -> list[Estimator | Transformer]:
    return [
        MedianImputer(MEASURES),
        Standardizer(MEASURES),
        NumericFeatureAssembler(SCALED_MEASURES),
    ]


def build_production_preprocessor(
    text_features: Sequence[str] = TEXT_FEATURES,
) -> Pipeline:
    """Build the regressor's feature preprocessing pipeline. The encoder is the last stage."""
    return Pipeline(
        stages=[
            GroupMedianImputer(presets.MEASURE_GROUPS),
            ConstantImputer(presets.TEXT_FILL_DEFAULTS),
            *_measure_stages(),
            LevelEncoder(text_features),
        ]
    )


def fit_production_preprocessor(
    train_df: DataFrame, text_features: Sequence[str]
) -> PipelineModel:
    """Fit the preprocessor. The encoder needs no numeric features, so it is fitted concurrently."""
    *upstream_stages, encoder = build_production_preprocessor(text_features).getStages()
    text_imputer = PipelineModel(
        [stage for stage in upstream_stages if isinstance(stage, ConstantImputer)]
    )
    upstream_model, encoder_model = run_concurrently(
        train_df.sparkSession,
        [
            lambda: Pipeline(stages=upstream_stages).fit(train_df),
            lambda: encoder.fit(text_imputer.transform(train_df)),
        ],
    )
    return PipelineModel([*upstream_model.stages, encoder_model])


def feature_names(encoder: LevelEncoderModel) -> DataFrame:
    """Map zero-based ``feature_no`` to ``feature_name``: numeric features, then indicators."""
    indicators = encoder.indicators().select(col("slot") + len(MEASURES), "name")
    feature_index = (
        F.array_position(F.lit(list(MEASURES)), col("column_name")).cast("int") - 1
    )
    measures = create_column_names_df(indicators.sparkSession, MEASURES).select(
        feature_index, "column_name"
    )
    return measures.union(indicators).toDF("feature_no", "feature_name")


@dataclass(frozen=True)
class ResearchFeatures:
    """Labelled research rows with ``split``, ``measures`` and ``slots``, plus the fitted stages."""

    rows: DataFrame
    scaling: PipelineModel
    encoder: LevelEncoderModel
    source: ScratchTable | None = None

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == TEST)

    def stored(self) -> "ResearchFeatures":
        """Materialize the columns that experiments need, since training reads them repeatedly.

        This discards the wide ``source`` table, so only the returned instance remains readable.
        """
        rows = self.rows.select(
            KEY, "split", LABEL, "brand", "price_segment", "measures", "slots"
        )
        materialized = replace(self, rows=materialize(rows), source=None)
        if self.source:
            self.source.discard()
        return materialized


def build_research_features(listings: DataFrame) -> ResearchFeatures:
    """Build the shared features for model comparison. Scaling is fitted on training rows only."""
    labelled = research_table(listings).filter(col(LABEL).isNotNull())
    source = ScratchTable(with_split(ensure_min_partitions(labelled)))
    rows = source.rows
    scaling, encoder = run_concurrently(
        rows.sparkSession,
        [
            lambda: Pipeline(stages=_measure_stages()).fit(
                rows.filter(col("split") == TRAIN)
            ),
            lambda: LevelEncoder.dummies(TEXT_FEATURES).fit(rows),
        ],
    )
    return ResearchFeatures(
        encoder.transform(scaling.transform(rows)), scaling, encoder, source
    )
