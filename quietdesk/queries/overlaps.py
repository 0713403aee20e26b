"""Queries that detect double counting caused by overlapping patterns or duplicate tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quietdesk.operators import duplicates, overlap
from quietdesk.queries.snapshot import Snapshot


def pattern_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of significant patterns in the last 30 days that share tickets."""
    return overlap.pattern_overlap(Snapshot(spark, folder).recent_tickets())


def account_noise_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each account's tickets in the last 30 days covered by significant patterns."""
    return overlap.noise_profile(Snapshot(spark, folder).recent_tickets())


def pattern_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster significant patterns in the last 30 days into families with high ticket overlap."""
    return overlap.pattern_families(Snapshot(spark, folder).recent_tickets())


def pattern_cover(spark: SparkSession, folder: str) -> DataFrame:
    """For each account, select a small set of patterns covering most of its tickets in the last 30 days."""
    return overlap.pattern_cover(Snapshot(spark, folder).recent_tickets())


def near_duplicate_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickets that are near-duplicates of an earlier ticket."""
    return duplicates.near_duplicates(Snapshot(spark, folder).tickets())


def duplicate_ticket_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate tickets into connected components, one per underlying request."""
    return duplicates.find_duplicate_groups(Snapshot(spark, folder).tickets())
