"""Business constants of the monitoring rules, in one place.

Thresholds, type codes, tier edges and review actions are policy, not code, so
they live here and every operator takes them as defaults it can override.
"""

from __future__ import annotations

from dataclasses import dataclass

# The eleven payload columns of a payment record, in file order.
PAYLOAD_COLUMNS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
)

MONEY_COLUMNS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")

# The five transaction type codes of the payment system.
KNOWN_TYPES = ("CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT")

# Types that move money out of an account and carry the fraud pattern.
SUSPICIOUS_TYPES = ("TRANSFER", "CASH_OUT")

# Key that identifies a repeated payment for key-based deduplication.
DUPLICATE_KEY = ("step", "nameOrig", "nameDest", "amount")

# Hours per step day; steps are hourly counters.
HOURS_PER_DAY = 24

# Start of step 1, used to turn steps into timestamps for streaming lateness.
STEP_ONE_START = "2026-03-02 00:00:00"


@dataclass(frozen=True)
class MonitoringRules:
    """Limits used by the SQL-side monitoring queries."""

    large_amount: int = 200_000
    medium_amount: int = 100_000
    structuring_count_over: int = 5
    structuring_total_over: int = 200_000
    repeated_pair_count_over: int = 10
    balance_tolerance: int = 1
    spike_factor: int = 3
    low_activity_under: int = 3
    band_low_under: int = 10_000
    band_medium_under: int = 100_000
    top_k: int = 10


RULES = MonitoringRules()


@dataclass(frozen=True)
class ModelSettings:
    """Training settings of the two fraud models."""

    test_share: float = 0.25
    seed: int = 42
    forest_trees: int = 200
    forest_depth: int = 12
    iso_trees: int = 200
    iso_sample: int = 256
    high_amount_quantile: float = 0.99


MODEL = ModelSettings()


@dataclass(frozen=True)
class RiskSettings:
    """Blend weights, tier edges and alert costs."""

    probability_weight: float = 0.7
    anomaly_weight: float = 0.3
    predict_threshold: float = 0.5
    cost_missed_fraud: float = 500.0
    cost_false_alarm: float = 8.0
    alert_score: float = 50.0
    top_risk_rows: int = 500
    qa_sample_rate: float = 0.01


RISK = RiskSettings()

# Risk tiers: (name, order, score_min, score_max, action, sla_hours).
# Scores fall in (lower, upper]; the lowest tier starts just above -1 and the
# highest ends at 101, so a score of exactly 25, 50 or 75 stays in the lower tier.
RISK_TIERS = (
    ("Low", 1, 0, 25, "Auto-approve (sample 1%)", None),
    ("Medium", 2, 25, 50, "Daily batch review", 24),
    ("High", 3, 50, 75, "Priority queue (SLA 1h)", 1),
    ("Critical", 4, 75, 100, "Immediate escalation / page on-call", 0),
)
TIER_EDGES = (-1.0, 25.0, 50.0, 75.0, 101.0)

# Alert-rule texts published with the recommended threshold, one per tier.
TIER_ALERT_RULES = tuple(
    (name.upper(), f"above {low} and up to {high}: {action}" if order > 1 else f"up to {high}: {action}")
    for name, order, low, high, action, _ in reversed(RISK_TIERS)
)

# Alert threshold grid: 99 points from 0.01 to 0.99, computed in double
# arithmetic as 0.01 + i * ((0.99 - 0.01) / 98).
GRID_START = 0.01
GRID_STOP = 0.99
GRID_POINTS = 99
GRID_STEP = (GRID_STOP - GRID_START) / (GRID_POINTS - 1)
INITIAL_THRESHOLD = 5  # place in the grid (0.06) of the threshold used until outcomes are known


def grid_thresholds() -> list[float]:
    return [GRID_START + i * GRID_STEP for i in range(GRID_POINTS)]


# Numeric model features, in vector order; type indicators follow them.
NUMERIC_FEATURES = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "errorBalanceOrig",
    "errorBalanceDest",
    "origZeroedOut",
    "destWasEmpty",
    "amtToOrigBal",
    "isMerchantDest",
    "hour",
    "highAmount",
)

# Part-of-day labels by hour range (inclusive bounds).
DAY_PERIODS = (
    (0, 5, "Night"),
    (6, 11, "Morning"),
    (12, 17, "Afternoon"),
    (18, 23, "Evening"),
)
