"""The alerting rule: exact decimal threshold test, status messages and topic routing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Depth below which a reading is an alert; compared as an exact decimal.
DEFAULT_THRESHOLD = Decimal("520.123")

# Status messages written into assessments:
#   alert  -> station key + "号水位线已经超出预警标准!" ("No. <key> water level has exceeded the warning standard!")
#   safe   -> "水位线安全!" ("Water level safe!")
#   legacy alert (older routing build, no key) -> "水位线已经超出预警标准!"
ALERT_MESSAGE_SUFFIX = "号水位线已经超出预警标准!"
SAFE_MESSAGE = "水位线安全!"
LEGACY_ALERT_MESSAGE = "水位线已经超出预警标准!"

# Text that stands in for a missing key inside a message (string concatenation of a null key).
NULL_KEY_TEXT = "null"

# Topic names of the alerting service.
READINGS_TOPIC = "level-readings"
ALERT_TOPIC = "level-standard"
SECOND_TOPIC = "level-out-of-standard"

# Consumer groups and the topic each one reads.
CLASSIFIER_GROUP = "level-classifier"
COUNTER_GROUP = "level-counter"
VALUE_COUNTER_GROUP = "level-value-counter"
GROUP_TOPICS = {
    CLASSIFIER_GROUP: READINGS_TOPIC,
    COUNTER_GROUP: ALERT_TOPIC,
    VALUE_COUNTER_GROUP: SECOND_TOPIC,
}

# Label of the printed count change stream.
CHANGE_LOG_LABEL = "Customer Transactions Counts"

DEPTH_TYPE = "decimal(38,18)"


def threshold_literal(threshold: Decimal | str | float = DEFAULT_THRESHOLD) -> Column:
    """The threshold as an exact ``decimal(38,18)`` literal."""
    return F.lit(Decimal(str(threshold))).cast(DEPTH_TYPE)


def is_alert(depth: Column, threshold: Decimal | str = DEFAULT_THRESHOLD) -> Column:
    """``depth < threshold`` as exact decimals; equality is safe.  Null depth gives null."""
    return depth < threshold_literal(threshold)


def key_text(key: Column) -> Column:
    """The key as it appears inside a message: a null key reads ``null``, others are kept verbatim."""
    return F.coalesce(key, F.lit(NULL_KEY_TEXT))


def warn_message(key: Column, warn: Column) -> Column:
    """Status message of an assessment: key + alert suffix for alerts, the safe text otherwise."""
    return (F.when(warn, F.concat(key_text(key), F.lit(ALERT_MESSAGE_SUFFIX)))
            .when(~warn, F.lit(SAFE_MESSAGE)))


def legacy_warn_message(warn: Column) -> Column:
    """Message of the older routing build, which left the key out of the alert text."""
    return F.when(warn, F.lit(LEGACY_ALERT_MESSAGE)).when(~warn, F.lit(SAFE_MESSAGE))


def route_topic(warn: Column, alert_topic: str = ALERT_TOPIC, safe_topic: str = SECOND_TOPIC) -> Column:
    """Output topic of an assessment: alerts to ``alert_topic``, safe rows to ``safe_topic``."""
    return F.when(warn, F.lit(alert_topic)).when(~warn, F.lit(safe_topic))
