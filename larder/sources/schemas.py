"""Input table schemas and column definitions shared across the warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DAY = DateType()
TIME = TimestampType()


def column(name: str, data_type: DataType, description: str) -> StructField:
    """Create a field whose description is stored as a column comment in Parquet files and catalogs."""
    return StructField(name, data_type, metadata={"comment": description})


PRODUCT = StructType(
    [
        column("id", TEXT, "Product id, mostly 13 digits; leading zeros matter"),
        column("code", TEXT, "Barcode"),
        column("product_name", TEXT, "Name of the product"),
        column("brands", TEXT, "Comma-separated brands"),
        column("countries", TEXT, "Comma-separated countries of sale"),
        column(
            "categories",
            TEXT,
            "Comma-separated categories, mostly from general to specific",
        ),
        column("ingredients_text", TEXT, "Ingredient label"),
        column("nutriscore_grade", TEXT, "Nutrition grade from A, the best, to E"),
        column("energy_100g", DOUBLE, "Kilocalories per 100 g"),
        column("sugars_100g", DOUBLE, "Grams of sugar per 100 g"),
    ]
)
PRODUCT_COLUMNS = tuple(PRODUCT.names)
TEXT_COLUMNS = PRODUCT_COLUMNS[:8]
NUTRIENTS = PRODUCT_COLUMNS[8:]

# A change in any of these columns creates a new product version.
TRACKED_COLUMNS = ("code", "product_name", "ingredients_text", "nutriscore_grade")

# Sort key for raw rows: greater values mean a more recent row.
LOAD_ORDER = ("loaded_at", "load_seq")

# Sort key for the stored versions of a product.
VERSION_ORDER = ("valid_from", "version_id")

LOAD_SEQ = column("load_seq", LONG, "Number that the loader gave the row")
LOAD_NO = column(
    "load_no",
    LONG,
    "Number of the warehouse's load; 0 for rows of an attached raw table",
)
LOADED_AT = column("loaded_at", TIME, "When the row's load ran")
LOAD_DAY = column("load_day", DAY, "UTC day of the loads")
VERSION_ID = column("version_id", LONG, "Unique number of the version")
VALID_FROM = column("valid_from", TIME, "Start of validity")
VALID_TO = column(
    "valid_to", TIME, "End of validity, exclusive; null while the version is open"
)
FILE_PATH = column("file_path", TEXT, "Path of the landed file")
LANDED_AT = column("landed_at", TIME, "When the file was uploaded")
CRAWL_ID = column("crawl_id", LONG, "One walk through the pages, restarts included")

PRODUCTS_RAW = StructType(
    [
        LOAD_SEQ,
        *PRODUCT,
        column("crawled_at", TIME, "When the page was fetched"),
        LOADED_AT,
    ]
)
PRODUCT_HISTORY = StructType([VERSION_ID, *PRODUCT, LOADED_AT, VALID_FROM, VALID_TO])
LANDED_FILES = StructType(
    [FILE_PATH, LANDED_AT, column("file_text", TEXT, "The whole file")]
)
API_PAGES = StructType(
    [
        column(
            "fetch_id", LONG, "One attempt to fetch a page; rows with one id are copies"
        ),
        CRAWL_ID,
        column("page_no", INT, "Page of the product search, from 1"),
        column("attempt", INT, "Try, from 1"),
        column("fetched_at", TIME, "Time of the request"),
        column("http_status", INT, "Status of the response; null if none came"),
        column("body", TEXT, "Text of the response"),
    ]
)
CRAWL_CHECKPOINTS = StructType(
    [
        column("save_id", LONG, "Unique number of the save"),
        CRAWL_ID,
        column("saved_at", TIME, "When the position was saved"),
        column("payload", TEXT, "JSON object with last_crawled_page"),
    ]
)
SWEEP_CRAWLS = StructType(
    [
        CRAWL_ID,
        column(
            "sweep_at",
            TIME,
            "Start of the sweep over the whole catalogue that the crawl is part of",
        ),
        column("page_count", INT, "Pages announced for the crawl"),
        column(
            "finished_at", TIME, "When the crawler reported its end; null if it did not"
        ),
    ]
)
SWEEP_PAGES = StructType(
    [
        column("listing_id", LONG, "Unique number of the delivery"),
        CRAWL_ID,
        API_PAGES["page_no"],
        column("product_ids", ArrayType(TEXT), "Raw ids on the page"),
    ]
)
COUNTRY_REGISTER = StructType(
    [
        column("country_name", TEXT, "Official name"),
        column(
            "abbreviations", ArrayType(TEXT), "Codes and other aliases of the country"
        ),
    ]
)


@dataclass(frozen=True)
class ListAttribute:
    """A multi-valued product attribute (brand, category or country) and its column names."""

    name: str
    list_column: str
    member_column: str

    @property
    def key_column(self) -> str:
        return f"{self.name}_sk"

    @property
    def history_name(self) -> str:
        return f"{self.name}_history"

    @property
    def member(self) -> StructField:
        return column(self.member_column, TEXT, f"Cleaned name of the {self.name}")

    @property
    def history(self) -> StructType:
        return StructType([self.member, LOADED_AT, VALID_FROM, VALID_TO])


BRAND = ListAttribute("brand", "brands", "brand_name")
CATEGORY = ListAttribute("category", "categories", "category_name")
COUNTRY = ListAttribute("country", "countries", "country_code")
LIST_ATTRIBUTES = (BRAND, CATEGORY, COUNTRY)
LIST_COLUMNS = tuple(attribute.list_column for attribute in LIST_ATTRIBUTES)

FACT_KEYS = ("product_sk", *(attribute.key_column for attribute in LIST_ATTRIBUTES))
FACT_MEASURES = (*NUTRIENTS, "nutriscore_grade")

INPUT_SCHEMAS = {
    "products_raw": PRODUCTS_RAW,
    "landed_files": LANDED_FILES,
    "api_pages": API_PAGES,
    "crawl_checkpoints": CRAWL_CHECKPOINTS,
    "sweep_crawls": SWEEP_CRAWLS,
    "sweep_pages": SWEEP_PAGES,
    "country_register": COUNTRY_REGISTER,
    "product_history": PRODUCT_HISTORY,
    **{attribute.history_name: attribute.history for attribute in LIST_ATTRIBUTES},
}


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def require_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise ``SchemaMismatchError`` if any expected column is missing or has the wrong data type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
