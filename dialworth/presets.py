"""Business rules and settings for watch pricing. The operators themselves are domain-agnostic."""

import math

from dialworth.functions.targets import Segmentation
from dialworth.learners.ensembles import BoosterSettings
from dialworth.learners.selection import SearchSpace
from dialworth.operators.outliers import CleaningStage
from dialworth.operators.rules import RangeRule
from dialworth.operators.validation import NumberLimits

# Plausible case diameter (mm) and weight (g) ranges by gender, in the order they are applied.
DIAMETER_RULES = (
    RangeRule("female_diameter", "gender", "Female", "case_diameter", high=40),
    RangeRule("unisex_diameter", "gender", "Unisex", "case_diameter", low=36, high=44),
    RangeRule("male_diameter", "gender", "Male", "case_diameter", high=50),
)
WEIGHT_RULES = (
    RangeRule("female_weight", "gender", "Female", "weight_g", low=20, high=150),
    RangeRule("male_weight", "gender", "Male", "weight_g", low=40, high=250),
    RangeRule("unisex_weight", "gender", "Unisex", "weight_g", low=30, high=200),
)
PLAUSIBILITY_RULES = DIAMETER_RULES + WEIGHT_RULES

# The cleaning stage at which each column is checked for outliers.
OUTLIER_STAGES = {
    "case_diameter": CleaningStage("raw"),
    "water_resistance": CleaningStage("diameter_rules", DIAMETER_RULES),
    "weight_g": CleaningStage("diameter_rules", DIAMETER_RULES),
    "price_usd": CleaningStage("all_rules", PLAUSIBILITY_RULES),
}

# Defaults for missing text values, and the grouping keys that define comparable watches.
TEXT_FILL_DEFAULTS = {
    "additional_feature": "No",
    "strap_color": "Unknown",
    "mechanism": "Unknown",
}
COMPARABLE_KEYS = ("gender", "case_material", "brand")
MEASURE_GROUPS = {"case_diameter": ("gender",), "weight_g": ("gender", "case_material")}
PRICE_GROUPS = {"price_usd": COMPARABLE_KEYS}

# Price segments in USD. Research, the API and the app differ in labels and boundary handling.
CURRENCY = "USD"
_SEGMENT_EDGES = (0, 500, 2500, 10000, math.inf)
RESEARCH_SEGMENTS = Segmentation(
    _SEGMENT_EDGES, ("Budget", "Mid", "Luxury", "Premium Luxury"), "right"
)
API_SEGMENTS = Segmentation(
    _SEGMENT_EDGES,
    ("Budget", "Mid-Range", "Luxury", "Premium Luxury"),
    "left",
    "Premium Luxury",
)
APP_SEGMENTS = Segmentation(
    _SEGMENT_EDGES, ("Budget", "Mid", "Luxury", "Premium Luxury"), "left", "Undefined"
)

# Validation constraints for the numeric fields in the estimator app and the web form.
APP_LIMITS = {
    "case_diameter": NumberLimits(low=28, high=70, step=0.1),
    "water_resistance": NumberLimits(choices=(3, 5, 10, 20, 50, 100, 200)),
    "warranty_years": NumberLimits(low=1, high=3, step=0.5),
    "weight_g": NumberLimits(low=46.7, high=500),
}
WEB_LIMITS = {
    "case_diameter": NumberLimits(step=0.1),
    "water_resistance": NumberLimits(step=1),
    "warranty_years": NumberLimits(step=1),
    "weight_g": NumberLimits(step=0.1),
}

# Hyperparameters for the comparison ensembles, the tuning search space and the production model.
FOREST_TREES = 200
COMPARISON_BOOSTER = BoosterSettings(n_trees=200, max_depth=6, learning_rate=0.1)
# Trees grow level-wise, so this is the maximum depth that guarantees at most 31 leaves.
SMALL_TREE_BOOSTER = BoosterSettings(
    n_trees=200,
    max_depth=4,
    learning_rate=0.1,
    min_leaf_rows=20,
    max_bins=255,
    groups_levels=True,
)
BOOSTER_SEARCH_SPACE = SearchSpace(
    n_trees=range(300, 1000),
    max_depth=range(4, 8),
    learning_rate=(0.03, 0.10),
    row_sample=(0.7, 1.0),
    feature_sample=(0.7, 0.8, 0.9),
    min_gain=(0.0, 0.1, 0.2),
)
TUNED_BOOSTER = BoosterSettings(
    n_trees=540,
    max_depth=7,
    learning_rate=0.04412034416347774,
    row_sample=0.794306794322898,
    feature_sample=0.8,
)
