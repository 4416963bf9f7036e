"""replicant: change-data-capture replication on Spark.

Turns logs of row changes (JSON change envelopes, one topic per table) into
up-to-date replica tables.  Every step is a DataFrame -> DataFrame operator
driven by a declarative entity description, so the same code runs on batch
backfills and on Structured Streaming micro-batches.
"""

from replicant.entity import Entity, Field, Rule
from replicant.presets import INVENTORY, PRODUCTS, WAREHOUSES, ENTITIES

__all__ = ["Entity", "Field", "Rule", "INVENTORY", "PRODUCTS", "WAREHOUSES", "ENTITIES"]
