"""Modelling jobs on staged transactions: chargeback risk, account segments, forecasts and anomaly scores."""

from strongroom.plans.models.anomalies import transaction_anomaly_scores
from strongroom.plans.models.chargebacks import chargeback_risk
from strongroom.plans.models.forecast import volume_forecast
from strongroom.plans.models.segments import account_segments

__all__ = [
    "account_segments",
    "chargeback_risk",
    "transaction_anomaly_scores",
    "volume_forecast",
]
