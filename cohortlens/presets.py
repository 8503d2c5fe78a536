"""Domain constants of the survey model.

Everything that is specific to the three surveys lives here: label lists, recode
tables, score weights, bin edges, feature order and model settings. Operators in
``cohortlens.operators`` are generic and take these values as arguments.
"""

from __future__ import annotations

# Unified schema, in column order. record_id identifies a row; Spark has no row order.
UNIFIED_COLUMNS = [
    "record_id", "year", "country", "age_group", "gender", "sleep_hours",
    "activity_days_per_week", "anxiety_diagnosis", "depression_diagnosis", "sought_help",
    "mental_health_risk_score", "high_risk", "social_support", "source",
]
UNIFIED_DDL = (
    "record_id bigint, year int, country string, age_group string, gender string, "
    "sleep_hours double, activity_days_per_week int, anxiety_diagnosis int, "
    "depression_diagnosis int, sought_help int, mental_health_risk_score double, "
    "high_risk int, social_support string, source string"
)

# Source tags written into the unified table, one per survey.
SOURCE_ADULT = "CDC_BRFSS"
SOURCE_CANADA = "CAMH_OSDUHS"
SOURCE_PAKISTAN = "Pakistan_NPMS_GSHS"

SCORE = "mental_health_risk_score"
HIGH_RISK_THRESHOLD = 50.0

# Self-rated mental health to a score base; unknown labels take a per-survey default.
SELF_RATING_BASE = {"Excellent": 0, "Very Good": 10, "Good": 25, "Fair": 50, "Poor": 80}
CANADA_BASE_DEFAULT = 25
PAKISTAN_BASE_DEFAULT = 30

# Number of close friends to a social-support level; anything else is Sometimes.
CLOSE_FRIENDS_SUPPORT = {0: "Never", 1: "Rarely", 2: "Sometimes", 3: "Usually", 4: "Always", 5: "Always"}
CLOSE_FRIENDS_DEFAULT = "Sometimes"

# Age groups. The analysis list leaves out 11-12; the dashboard list includes it.
YOUTH_AGE_GROUPS = ["12-13", "13-14", "14-15", "15-16", "16-17", "17-18", "18-24"]
ANALYSIS_AGE_ORDER = YOUTH_AGE_GROUPS + ["25-34", "35-44", "45-54", "55-64", "65+"]
DASHBOARD_AGE_ORDER = ["11-12"] + ANALYSIS_AGE_ORDER
# The dashboard's youth cohort counts 11-12 as youth.
DASHBOARD_YOUTH_AGE_GROUPS = ["11-12"] + YOUTH_AGE_GROUPS

SUPPORT_ORDER = ["Never", "Rarely", "Sometimes", "Usually", "Always"]

# Right-closed bins (lo, hi] with their labels.
SLEEP_EDGES = [0, 5, 6, 7, 8, 9, 12]
SLEEP_LABELS = ["<5h", "5-6h", "6-7h", "7-8h", "8-9h", "9h+"]
ACTIVITY_EDGES = [-1, 0, 1, 3, 5, 7]
ACTIVITY_LABELS = ["None", "1 day", "2-3 days", "4-5 days", "6-7 days"]

# Score histogram: 40 equal-width bins over 0..100, the last bin closed.
HISTOGRAM_BINS = 40
HISTOGRAM_RANGE = (0.0, 100.0)

# Measures of the unified table: output name -> source column.
MEASURE_COLUMNS = {
    "avg_risk_score": SCORE,
    "high_risk_rate": "high_risk",
    "anxiety_rate": "anxiety_diagnosis",
    "depression_rate": "depression_diagnosis",
    "help_seeking_rate": "sought_help",
    "avg_sleep_hours": "sleep_hours",
    "avg_sleep": "sleep_hours",
    "avg_activity_days": "activity_days_per_week",
}
# Decimal places of fixed-precision doubles, so their sums can be exact.
COLUMN_SCALE = {SCORE: 2, "sleep_hours": 1}

NUMERIC_SUMMARY_COLUMNS = [
    "year", "sleep_hours", "activity_days_per_week", "anxiety_diagnosis",
    "depression_diagnosis", "sought_help", SCORE, "high_risk",
]
CORRELATION_COLUMNS = [
    SCORE, "sleep_hours", "activity_days_per_week", "anxiety_diagnosis",
    "depression_diagnosis", "sought_help",
]

# Feature encoding. Training maps 11-12 to the default 30; the dashboard variant maps it to 11.5.
AGE_NUMERIC = {
    "12-13": 12.5, "13-14": 13.5, "14-15": 14.5, "15-16": 15.5, "16-17": 16.5, "17-18": 17.5,
    "18-24": 21.0, "25-34": 29.5, "35-44": 39.5, "45-54": 49.5, "55-64": 59.5, "65+": 70.0,
}
AGE_NUMERIC_DEFAULT = 30.0
AGE_NUMERIC_DASHBOARD = {"11-12": 11.5, **AGE_NUMERIC}
GENDER_CODES = {"Male": 0, "Female": 1}
GENDER_DEFAULT = 2
COUNTRY_CODES = {"Canada": 1}
COUNTRY_DEFAULT = 0
SUPPORT_CODES = {"Never": 0, "Rarely": 1, "Sometimes": 2, "Usually": 3, "Always": 4}
SUPPORT_DEFAULT = 2
YOUTH_AGE_LIMIT = 25.0

FEATURE_COLUMNS = [
    "age_numeric", "gender_encoded", "country_encoded", "is_youth", "sleep_hours",
    "sleep_deprived", "severely_sleep_deprived", "activity_days_per_week", "low_activity",
    "anxiety_diagnosis", "depression_diagnosis", "sought_help", "comorbid",
    "social_support_encoded", "socially_isolated", "lifestyle_risk", "youth_sleep_deprived",
]
TARGET = "high_risk"
CLASS_NAMES = {0: "Low Risk", 1: "High Risk"}

# Model selection.
SPLIT_SEED = 42
TEST_SHARE = 0.2
CV_FOLDS = 5
CANDIDATES = ["logistic_regression", "random_forest", "gradient_boosting"]
LOGISTIC_C = 1.0
LOGISTIC_MAX_ITER = 1000
FOREST_TREES = 100
FOREST_DEPTH = 8
FOREST_FEATURES_PER_SPLIT = "4"
BOOSTING_STAGES = 100
BOOSTING_DEPTH = 4
BOOSTING_STEP = 0.1
MODEL_SEED = 42
# sleep_hours has up to 91 distinct values; 128 bins keep every split point.
TREE_MAX_BINS = 128

# Risk levels of a scored probability: lower bound -> level, highest first.
RISK_LEVELS = [(0.75, "Critical"), (0.50, "High"), (0.30, "Moderate")]
RISK_LEVEL_DEFAULT = "Low"

# Effect-size bands of |Cohen's d|: upper bound (exclusive) -> label.
EFFECT_SIZE_BANDS = [(0.2, "negligible"), (0.5, "small"), (0.8, "medium")]
EFFECT_SIZE_TOP = "large"

SIGNIFICANCE_LEVEL = 0.05
