"""Identifiers derived from log records: application ids, attempts and document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key names and marker of the normalised record.
CONTAINER_KEY = "yarnContainerId"
APPLICATION_KEY = "yarnApplicationId"
UNKNOWN = "UNKNOWN"

# A YARN container id, optionally with the epoch token: container_e03_<rm start>_<app seq>_<attempt>_<n>.
EPOCH_CONTAINER_PATTERN = r"^container_(?:e[0-9]+_)?([0-9]+)_([0-9]+)_[0-9]+_[0-9]+\z"


def id_tokens(container_id: Column) -> Column:
    """Split a container id at every ``_`` after dropping trailing empty tokens."""
    return F.split(F.regexp_replace(container_id, r"_+\z", ""), "_")


def application_id(container_id: Column) -> Column:
    """``application_`` + second token + ``_`` + third token, or NULL with fewer than three tokens.

    No prefix or digits are checked, so the epoch form yields
    ``application_e03_<rm start>``.
    """
    tokens = id_tokens(container_id)
    return F.when(
        F.size(tokens) >= 3,
        F.concat(F.lit("application_"), F.get(tokens, 1), F.lit("_"), F.get(tokens, 2)),
    )


def application_id_epoch_aware(container_id: Column) -> Column:
    """Application id that understands ``container_eNN_...``; token rule otherwise."""
    matched = container_id.rlike(EPOCH_CONTAINER_PATTERN)
    return F.when(
        matched,
        F.concat(
            F.lit("application_"),
            F.regexp_extract(container_id, EPOCH_CONTAINER_PATTERN, 1),
            F.lit("_"),
            F.regexp_extract(container_id, EPOCH_CONTAINER_PATTERN, 2),
        ),
    ).otherwise(application_id(container_id))


def attempt_number(container_id: Column) -> Column:
    """Second-to-last token of the container id as a whole number of any size, in digits; NULL when not all digits."""
    tokens = id_tokens(container_id)
    token = F.get(tokens, F.size(tokens) - 2)
    return F.when(token.rlike(r"^[0-9]+\z"), F.regexp_replace(token, "^0+(?=[0-9])", ""))


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """``<topic>-<partition>-<offset>``: the identity of a topic message as text."""
    return F.concat_ws("-", topic, partition.cast("string"), offset.cast("string"))


def document_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Stable index document id: SHA-256 (hex) of the message identity text.

    A record read twice gets the same id, so a resend overwrites itself, while
    identical content at another offset stays a separate document.
    """
    return F.sha2(message_id(topic, partition, offset), 256)
