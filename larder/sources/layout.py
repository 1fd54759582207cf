"""Table definitions for the silver, snapshot and gold layers."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from larder.sources.schemas import (
    FACT_KEYS,
    FACT_MEASURES,
    FLAG,
    LIST_ATTRIBUTES,
    LOAD_NO,
    LOAD_SEQ,
    LOADED_AT,
    LONG,
    PRODUCT,
    PRODUCT_HISTORY,
    TEXT,
    TIME,
    TRACKED_COLUMNS,
    VALID_FROM,
    VALID_TO,
    ListAttribute,
    column,
)
from larder.sources.table import Partitioning, TableSpec

PRODUCT_ID = column("product_id", TEXT, "Cleaned id of the product")
PRODUCT_SK = column(
    "product_sk", TEXT, "MD5 of the product id, shared by all its versions"
)
IS_CURRENT = column("is_current", FLAG, "Whether the version is open")


def _member_key(kind: ListAttribute) -> StructField:
    return column(kind.key_column, TEXT, f"MD5 of the {kind.name} name")


STG_PRODUCTS = TableSpec(
    "silver",
    "stg_products",
    StructType([*PRODUCT, LOADED_AT, LOAD_SEQ, LOAD_NO]),
    key=("id",),
    defaults={"load_no": 0},
)
STG_MEMBERS = {
    kind: TableSpec(
        "silver",
        f"stg_{kind.list_column}",
        StructType(
            [
                PRODUCT_ID,
                column("product_code", TEXT, "Cleaned barcode"),
                kind.member,
                LOADED_AT,
            ]
        ),
    )
    for kind in LIST_ATTRIBUTES
}

# Open and closed versions are stored in separate files, so Parquet statistics let a snapshot skip the closed ones.
SNAP_PRODUCTS = TableSpec(
    "snapshots",
    "snap_products",
    PRODUCT_HISTORY,
    key=("version_id",),
    partitioning=Partitioning(
        lambda: F.when(F.isnull("valid_to"), "open").otherwise("closed"), gathered=False
    ),
)
SNAP_MEMBERS = {
    kind: TableSpec("snapshots", f"snap_{kind.list_column}", kind.history)
    for kind in LIST_ATTRIBUTES
}

DIM_PRODUCT = TableSpec(
    "gold",
    "dim_product",
    StructType(
        [
            PRODUCT_SK,
            column(
                "product_version_sk",
                TEXT,
                "MD5 of the product id and the start of this version",
            ),
            PRODUCT_ID,
            *(PRODUCT[name] for name in TRACKED_COLUMNS),
            VALID_FROM,
            VALID_TO,
            IS_CURRENT,
        ]
    ),
)
DIM_MEMBERS = {
    kind: TableSpec(
        "gold",
        f"dim_{kind.name}",
        StructType([_member_key(kind), kind.member, VALID_FROM, VALID_TO, IS_CURRENT]),
    )
    for kind in LIST_ATTRIBUTES
}
BRIDGES = {
    kind: TableSpec(
        "gold", f"bridge_product_{kind.name}", StructType([PRODUCT_ID, kind.member])
    )
    for kind in LIST_ATTRIBUTES
}
FACT_NUTRITION = TableSpec(
    "gold",
    "fact_nutrition",
    StructType(
        [
            column("fact_id", LONG, "Unique number of the row"),
            PRODUCT_SK,
            *map(_member_key, LIST_ATTRIBUTES),
            *(PRODUCT[name] for name in FACT_MEASURES),
            column("load_time", TIME, "When the product's row was loaded"),
        ]
    ),
    key=FACT_KEYS,
)

BUILT_TABLES = (
    STG_PRODUCTS,
    *STG_MEMBERS.values(),
    SNAP_PRODUCTS,
    *SNAP_MEMBERS.values(),
    DIM_PRODUCT,
    *DIM_MEMBERS.values(),
    *BRIDGES.values(),
    FACT_NUTRITION,
)
