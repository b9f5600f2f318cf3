"""Declared schemas of the twelve source tables of the channel report."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B, TS, D = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "accounts": _struct(("user_id", L), ("primary_plan_type", S), ("created_at", TS)),
    "integrations": _struct(
        ("integration_id", L),
        ("user_id", L),
        ("name", S),
        ("type", S),
        ("created_at", TS),
        ("user_created_at", TS),
        ("is_deleted", B),
        ("deleted_at", TS),
    ),
    "monthly_profiles": _struct(
        ("user_id", L),
        ("month", D),
        ("monthly_plan", S),
        ("email_inline", B),
        ("analyzer_enabled", B),
        ("industry", S),
        ("ecomm_level", S),
        ("is_high_value", B),
        ("country", S),
        ("language", S),
    ),
    "weekly_activity": _struct(
        ("user_id", L), ("week", D), ("wau", B), ("active_days", L), ("logins", L)
    ),
    "segment_actions": _struct(
        ("user_id", L),
        ("action_date", D),
        ("action_type", S),
        ("all_action_count", L),
        ("loaded_at", TS),
    ),
    "email_sends": _struct(
        ("user_id", L),
        ("send_date", D),
        ("campaign_id", L),
        ("sends", _struct(("sent", L), ("delivered", L), ("opened", L), ("bounced", L))),
        ("loaded_at", TS),
    ),
    "journeys": _struct(
        ("journey_id", L),
        ("user_id", L),
        ("journey_name", S),
        ("status", S),
        ("step_count", L),
        ("created_at", TS),
    ),
    "sms_rollup": _struct(
        ("user_id", L),
        ("day", D),
        (
            "metrics",
            _struct(
                (
                    "message",
                    _struct(
                        ("outbound", _struct(("delivered_message_count", L), ("sent_message_count", L))),
                        ("inbound", _struct(("received_message_count", L))),
                    ),
                )
            ),
        ),
    ),
    "transactional_sends": _struct(("user_id", L), ("day", D), ("sent", L), ("delivered", L)),
    "outreach_rollup": _struct(
        ("user_id", L),
        ("day", D),
        ("is_chat_outreach", B),
        ("delivery_metrics", _struct(("total_messages_delivered", L), ("total_messages_sent", L))),
    ),
    "churn_details": _struct(
        ("user_id", L), ("churned_at", D), ("reason", S), ("plan_at_churn", S)
    ),
    "billing_orders": _struct(
        ("order_id", L),
        ("user_id", L),
        ("ordered_at", TS),
        ("new_conversion", B),
        ("plan", S),
        ("amount", T.DoubleType()),
        ("days_from_signup_to_order", L),
    ),
}

# Tables that only single jobs read; they are not part of the channel report.
LEDGER_SCHEMAS: dict[str, T.StructType] = {
    "acquisition_spend": _struct(
        ("entry_id", L), ("day", D), ("channel", S), ("amount", T.DoubleType()), ("visitors", L)
    ),
    "experiment_runs": _struct(
        ("run_id", L),
        ("name", S),
        ("started_at", TS),
        ("parameters", _struct(("algorithm", S), ("learning_rate", S), ("max_depth", S))),
        ("metrics", _struct(*[(m, T.DoubleType()) for m in ("accuracy", "f1", "auc_roc", "rmse")])),
        ("tags", T.ArrayType(S)),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Timestamp columns whose newest value tells how fresh a source is.
FRESHNESS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("accounts", "created_at"),
    ("integrations", "created_at"),
    ("segment_actions", "loaded_at"),
    ("email_sends", "loaded_at"),
    ("journeys", "created_at"),
    ("billing_orders", "ordered_at"),
)
