"""Definitions of the three feeds: columns, natural keys and data quality rules.

Column names come from the source systems: pozo = well, fecha = date, mes = month, aceite = oil,
agua = water, precio = price.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from welltally.operators.expectations import Rule

LINEAGE_TYPES = {"source_file": "string", "landed_at": "timestamp"}
LINEAGE_COLUMNS = tuple(LINEAGE_TYPES)
# Row metadata that bronze and silver store in addition to the lineage columns.
METADATA_COLUMNS = ("_source", "batch_id", "period")
# Files uploaded by contractors, one row per file.
UPLOAD_SCHEMA = "file_path string, feed string, landed_at timestamp, csv_text string"

WELL_ID_NOT_NULL = Rule("not_null_pozo", "pozo_id IS NOT NULL")
DATE_NOT_NULL = Rule("not_null_fecha", "fecha IS NOT NULL")


@dataclass(frozen=True)
class Feed:
    """Definition of an input feed. Rules are evaluated on typed values."""

    name: str
    archive: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    silver_rules: tuple[Rule, ...]
    bronze_rules: tuple[Rule, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """The columns of the feed's CSV files, in order."""
        return self.keys + self.measures

    @property
    def columns(self) -> tuple[str, ...]:
        """The CSV fields followed by the lineage columns."""
        return self.fields + LINEAGE_COLUMNS

    @property
    def raw_schema(self) -> str:
        """The DDL schema of raw records, with every CSV field as a string."""
        return ", ".join(
            f"{name} {LINEAGE_TYPES.get(name, 'string')}" for name in self.columns
        )

    def added_columns(self, table_columns: Iterable[str]) -> list[str]:
        """Return the bronze or silver ``table_columns`` added by schema drift, sorted by name."""
        return sorted(set(table_columns) - {*self.columns, *METADATA_COLUMNS})

    def leading_measure_only(self) -> Feed:
        """Return a copy with only the first measure, to avoid reading and shuffling the rest.

        Deduplication breaks ties on the measures in order, so the first measure is unaffected.
        """
        return replace(self, measures=self.measures[:1])


PRODUCTION = Feed(
    name="production",
    archive="production_feed",
    keys=("pozo_id", "fecha"),
    measures=("aceite_bbl", "gas_m3", "agua_bbl"),
    bronze_rules=(
        Rule("valid_oil", "aceite_bbl >= 0"),
        replace(WELL_ID_NOT_NULL, on_failure="drop"),
    ),
    silver_rules=(
        WELL_ID_NOT_NULL,
        DATE_NOT_NULL,
        Rule("oil_non_negative", "aceite_bbl >= 0"),
    ),
)
COSTS = Feed(
    name="costs",
    archive="cost_feed",
    keys=("pozo_id", "fecha"),
    measures=("opex_usd", "capex_usd"),
    silver_rules=(
        WELL_ID_NOT_NULL,
        DATE_NOT_NULL,
        Rule("opex_non_negative", "opex_usd >= 0"),
        Rule("capex_non_negative", "capex_usd >= 0"),
    ),
)
PRICES = Feed(
    name="prices",
    archive="price_feed",
    keys=("fecha",),
    measures=("precio_usd_bbl",),
    silver_rules=(DATE_NOT_NULL, Rule("price_positive", "precio_usd_bbl > 0")),
)
FEEDS = (PRODUCTION, COSTS, PRICES)

OIL = PRODUCTION.leading_measure_only()
OPEX = COSTS.leading_measure_only()
