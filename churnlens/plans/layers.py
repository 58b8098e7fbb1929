"""Lazy construction of the raw and clean layers from a folder of staged feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.clean import (
    clean_accounts,
    clean_churn_events,
    clean_feature_usage,
    clean_subscriptions,
    clean_support_tickets,
)
from churnlens.operators.load import LOADERS
from churnlens.settings import DEFAULT_LOADED_AT
from churnlens.sources.staging import read_all_staged


@dataclass
class CleanLayer:
    accounts: DataFrame
    subscriptions: DataFrame
    churn_events: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "clean_accounts": self.accounts,
            "clean_subscriptions": self.subscriptions,
            "clean_churn_events": self.churn_events,
            "clean_feature_usage": self.feature_usage,
            "clean_support_tickets": self.support_tickets,
        }


def staged(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return read_all_staged(spark, data_dir, fmt)


def raw_layer(feeds: dict[str, DataFrame], loaded_at=DEFAULT_LOADED_AT) -> dict[str, DataFrame]:
    """Load outputs keyed by raw table name."""
    return {raw: loader(feeds[feed], loaded_at) for feed, (raw, loader, _) in LOADERS.items()}


def clean_layer_from_raw(raw: dict[str, DataFrame]) -> CleanLayer:
    return CleanLayer(
        accounts=clean_accounts(raw["raw_accounts"]),
        subscriptions=clean_subscriptions(raw["raw_subscriptions"]),
        churn_events=clean_churn_events(raw["raw_churn_events"]),
        feature_usage=clean_feature_usage(raw["raw_feature_usage"]),
        support_tickets=clean_support_tickets(raw["raw_support_tickets"]),
    )


def clean_layer(spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOADED_AT) -> CleanLayer:
    """The clean layer computed lazily from the staged feeds under ``data_dir``."""
    return clean_layer_from_raw(raw_layer(staged(spark, data_dir), loaded_at))
