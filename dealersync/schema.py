"""Table registry: loaded columns, business keys and how each table is synced.

Column lists are in load order. The warehouse binds columns by position, so
the order here is part of what every extract and load promises.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Change-feed metadata columns appended to a table's own columns.
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
META_COLUMNS = (CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP)

# Change types written by the feed.
INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
DELETE = "delete"
CHANGE_TYPES = (INSERT, UPDATE_PREIMAGE, UPDATE_POSTIMAGE, DELETE)

# The 22 invoice columns loaded into the warehouse, in load order.
INVOICE_COLUMNS = (
    "dealer_map_cd", "loc_cd", "comp_fa", "parent_group", "inv_type", "inv_num",
    "inv_date", "order_num", "order_date", "order_party_cd", "allot_num",
    "inv_party_cd", "area_cd", "variant_cd", "ecolor_cd", "icolor_cd", "vin",
    "engine_num", "chassis_num", "price_for_cd", "desg_cd", "cancel_date",
)
# Invoice business key.
INVOICE_KEY = ("parent_group", "dealer_map_cd", "loc_cd", "comp_fa", "inv_num", "inv_type")

# The nine order-book columns loaded into the warehouse, in load order.
ORDER_COLUMNS = (
    "dealer_map_cd", "order_num", "loc_cd", "comp_fa", "parent_group",
    "state_cd", "tehsil_cd", "village_cd", "village_type",
)
# Order-book business key.
ORDER_KEY = ("parent_group", "dealer_map_cd", "loc_cd", "comp_fa", "order_num")

# Columns an invoice and its order share.
ORDER_LINK = ("parent_group", "dealer_map_cd", "loc_cd", "comp_fa", "order_num")

# The fourteen designation columns kept from the catalog, in load order.
DESIGNATION_COLUMNS = (
    "principal_map_cd", "desg_cd", "desg_desc", "created_date", "created_by",
    "modified_date", "modified_by", "desig_group", "enq_assign_yn",
    "srv_enq_assign_yn", "dealer_category", "profile_id", "profile_desc",
    "profile_group",
)

# Expected Spark type names of the loaded columns, for conformance checks.
INVOICE_TYPES = {
    "dealer_map_cd": "bigint", "inv_date": "timestamp_ntz",
    "order_date": "timestamp_ntz", "cancel_date": "timestamp_ntz",
}
ORDER_TYPES = {"dealer_map_cd": "bigint"}
DESIGNATION_TYPES = {
    "principal_map_cd": "bigint", "created_date": "timestamp_ntz",
    "modified_date": "timestamp_ntz", "profile_id": "bigint",
}
META_TYPES = {CHANGE_TYPE: "string", COMMIT_VERSION: "bigint", COMMIT_TIMESTAMP: "timestamp"}


def expected_types(columns, overrides) -> list[tuple[str, str]]:
    """(column, type) pairs: the overrides where given, else string."""
    return [(c, overrides.get(c, "string")) for c in columns]


# Load strategies.
FULL_REFRESH = "full_refresh"
UPSERT = "upsert"
DIRECT = "direct"


@dataclass(frozen=True)
class TableSpec:
    """How one source table travels from the lake to the final layer.

    kind: ``master`` (snapshot), ``transaction`` (change feed) or ``catalog``.
    strategy: how the final table is refreshed.
    columns: ordered allow-list of loaded columns; ``None`` keeps all.
    keys: business key for upserts.
    """

    name: str
    kind: str
    strategy: str
    columns: tuple[str, ...] | None = None
    keys: tuple[str, ...] = field(default_factory=tuple)
    active: bool = True


MASTER_TABLES = (
    TableSpec("dealer_outlets", "master", FULL_REFRESH),
    TableSpec("geo_regions", "master", FULL_REFRESH),
    TableSpec("geo_states", "master", FULL_REFRESH),
    TableSpec("geo_tehsils", "master", FULL_REFRESH),
    TableSpec("geo_villages", "master", FULL_REFRESH),
    TableSpec("dealer_staff", "master", FULL_REFRESH),
)

TRANSACTION_TABLES = (
    TableSpec("invoice_feed", "transaction", UPSERT, INVOICE_COLUMNS, INVOICE_KEY),
    TableSpec("order_feed", "transaction", UPSERT, ORDER_COLUMNS, ORDER_KEY),
)

CATALOG_TABLES = (
    TableSpec("designations", "catalog", DIRECT, DESIGNATION_COLUMNS),
    TableSpec("payroll_locations", "catalog", DIRECT),
    TableSpec("payroll_staff", "catalog", DIRECT),
)

ALL_TABLES = MASTER_TABLES + TRANSACTION_TABLES + CATALOG_TABLES


def spec(name: str) -> TableSpec:
    for table in ALL_TABLES:
        if table.name == name:
            return table
    raise KeyError(name)
