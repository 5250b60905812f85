"""Predefined matching queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthfeed.matching.comparables import find_comparables
from hearthfeed.matching.publishers import find_firm_networks
from hearthfeed.matching.relistings import trace_relistings
from hearthfeed.schema.tables import IMAGES, LISTINGS
from hearthfeed.sources.landed import read_table


def nearby_comparables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest comparable properties within a kilometre of each property."""
    return find_comparables(read_table(spark, sf_dir, LISTINGS))


def publisher_networks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return networks of publishing firms that share email addresses or phone numbers."""
    return find_firm_networks(read_table(spark, sf_dir, LISTINGS))


def relisting_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each listing back through its relisting chain to the original listing."""
    return trace_relistings(read_table(spark, sf_dir, LISTINGS))
