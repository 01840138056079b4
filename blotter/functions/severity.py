"""Label, score and severity level definitions.

Label 0 marks serious (Part 1) offences and label 1 all others. A score, also called severity, is the
probability of label 1. Levels and alerts are therefore driven by `p_part1`, which is one minus the score.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
# Training class weight of label 1 relative to label 0.
LABEL1_WEIGHT = 2.0
# Scores are clipped to these bounds before taking logarithms.
SCORE_LIMITS = (0.0000001, 0.9999999)

LOW, MEDIUM, HIGH = 0, 1, 2
# Inclusive lower bounds on p_part1 for the medium and high levels.
LEVEL_THRESHOLDS = (1 / 3, 2 / 3)
LEVEL_NAMES = ("Low", "Medium", "High")
LEVEL_RESPONSES = (
    "File for routine follow-up",
    "Send the next free patrol",
    "Dispatch a unit immediately",
)


def encode_label(part_1_2: Column) -> Column:
    """Encode Part 1 as 0 and any other code as 1."""
    return F.when(part_1_2 == 1, 0).otherwise(1)


def predicted_label(score: Column) -> Column:
    """Return the more probable label. A score of exactly 0.5 maps to 0."""
    return (score > DECISION_THRESHOLD).cast("int")


def p_part1(score: Column) -> Column:
    """Return the probability of a Part 1 offence."""
    return 1 - score


def severity_level(
    score: Column, cuts: tuple[float, float] = LEVEL_THRESHOLDS
) -> Column:
    """Return LOW, MEDIUM or HIGH by counting the thresholds in `cuts` that the Part 1 probability meets."""
    meets_medium, meets_high = (p_part1(score) >= threshold for threshold in cuts)
    return meets_medium.cast("int") + meets_high.cast("int")


def level_name(level: Column) -> Column:
    """Return the display name of a severity level."""
    return F.get(F.lit(list(LEVEL_NAMES)), level)


def recommended_response(level: Column) -> Column:
    """Return the recommended dispatcher action for a severity level."""
    return F.get(F.lit(list(LEVEL_RESPONSES)), level)


def confidence(score: Column) -> Column:
    """Return the probability of the predicted label."""
    return F.greatest(score, 1 - score)


def clip_score(score: Column) -> Column:
    """Clip the score away from 0 and 1 so that log(score) and log(1 - score) are finite."""
    lower_bound, upper_bound = SCORE_LIMITS
    return F.least(F.greatest(score, F.lit(lower_bound)), F.lit(upper_bound))
