"""Identify repeat callers by the contact details mentioned in their calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.functions.expressions import stable_id
from callaudit.functions.pii import extract_email_addresses, extract_phone_numbers
from callaudit.operators.components import connected_components
from callaudit.operators.keyed import current_scripts, skew_join
from callaudit.operators.ordering import number_rows_per_key
from callaudit.session import checkpoint


def link_repeat_callers(scripts: DataFrame) -> DataFrame:
    """Group an account's calls that are linked, directly or transitively, by a phone number or email address.

    Graph nodes are contacts rather than calls: each call adds edges from its minimum contact ID to
    its other contacts, so a number shared by a million calls is still one node. Contacts are stored
    only as hashes.
    """
    raw_contacts = F.concat(
        extract_email_addresses("customer_text"), extract_phone_numbers("customer_text")
    )
    contact_ids = F.transform(
        F.array_distinct(raw_contacts), lambda contact: stable_id("account_id", contact)
    )
    calls = current_scripts(scripts, "account_id", "customer_text", "created_at")
    calls = checkpoint(
        calls.select(
            "script_id", "account_id", "created_at", contact_ids.alias("contacts")
        )
    )
    calls = calls.withColumn("node", F.array_min("contacts"))

    edges = calls.select(
        F.col("node").alias("a"), F.explode("contacts").alias("b")
    ).filter("a != b")
    caller_id = F.coalesce("component", "node", F.concat(F.lit("call:"), "script_id"))
    linked_calls = skew_join(
        calls, connected_components(edges), ["node"], "left"
    ).select("script_id", "account_id", "created_at", caller_id.alias("caller"))
    numbered_calls = number_rows_per_key(
        linked_calls,
        ["caller"],
        ["created_at", "script_id"],
        "call_no",
        F.min("script_id").alias("group_id"),
        F.count("*").alias("n_calls"),
    )
    return numbered_calls.select(
        "script_id", "account_id", "group_id", "n_calls", "call_no"
    )
