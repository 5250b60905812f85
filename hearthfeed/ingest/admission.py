"""Admission control for deliveries. Rejected deliveries are never parsed or logged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.addresses import AddressRule, address_key
from hearthfeed.ingest.feeds import LISTING_FEEDS, Feed

MAX_BODY_BYTES = 10 * 1024 * 1024
UNSET_RULE = "(unset)"


@dataclass(frozen=True)
class Gate:
    """Filters deliveries by registered feed, maximum body size and IP allowlist."""

    feeds: tuple[Feed, ...] = LISTING_FEEDS
    address_rule: AddressRule | None = None
    max_body_bytes: int = MAX_BODY_BYTES

    def __post_init__(self) -> None:
        if not self.feeds or len(set(self.feed_names)) < len(self.feeds):
            raise ValueError(
                f"a gate needs one or more distinctly named feeds, not {self.feed_names}"
            )

    @property
    def feed_names(self) -> list[str]:
        return [feed.name for feed in self.feeds]

    def admit(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries that pass every admission check."""
        for condition in reversed(self._tests().values()):
            deliveries = deliveries.filter(condition)
        return deliveries

    def judge(self, deliveries: DataFrame) -> DataFrame:
        """Add an `admitted` flag and, for rejected deliveries, the first failed check as `reason`."""
        rejection_reason = F.coalesce(
            *(F.when(~condition, reason) for reason, condition in self._tests().items())
        )
        return deliveries.withColumn("reason", rejection_reason).withColumn(
            "admitted", F.isnull("reason")
        )

    def _tests(self) -> dict[str, Column]:
        checks = {}
        if rule := self.address_rule:
            # Behind a proxy the sender is the forwarded client IP; otherwise it is the socket's peer address.
            checks["forbidden_ip"] = rule.covers(
                address_key("request_ip")
            ) | rule.covers(address_key("remote_ip"))
        checks["too_large"] = F.octet_length("body") <= self.max_body_bytes
        checks["unknown_feed"] = F.col("event_type").isin(self.feed_names)
        return checks


def once_each(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by `delivery_id`. Identical bodies with different ids are kept."""
    return deliveries.dropDuplicates(["delivery_id"])


def compare_address_rules(deliveries: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Count the deliveries each candidate rule would admit, reject, or admit only by socket address.

    Each distinct address pair is parsed once, and all rules are aggregated in a single pass.
    """

    def count_deliveries(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("deliveries"))))

    def evaluate_rule(rule_text: str) -> Column:
        rule = None if rule_text == UNSET_RULE else AddressRule.parse(rule_text)
        client_allowed, socket_allowed = (
            rule.covers(F.col(key)) if rule else F.lit(True)
            for key in ("client", "socket")
        )
        return F.struct(
            F.lit(rule_text).alias("rule"),
            count_deliveries(client_allowed | socket_allowed).alias("admitted"),
            count_deliveries(~(client_allowed | socket_allowed)).alias("refused"),
            count_deliveries(socket_allowed & ~client_allowed).alias("socket_only"),
        )

    rule_counts = F.array(*map(evaluate_rule, rules))
    sender_counts = (
        once_each(deliveries.select("delivery_id", "request_ip", "remote_ip"))
        .groupBy("request_ip", "remote_ip")
        .agg(F.count("*").alias("deliveries"))
        .select(
            address_key("request_ip").alias("client"),
            address_key("remote_ip").alias("socket"),
            "deliveries",
        )
    )
    return sender_counts.agg(rule_counts.alias("outcomes")).select(F.inline("outcomes"))
