"""Schemas for all tables, and column constraints for the raw extracts."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tradeloom.functions import parsing

TEXT = StringType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class RawColumnSpec:
    """Spec for a raw extract column: a string of at most `limit` characters, or a value parsed by `parser`."""

    name: str
    limit: int | None = None
    parser: parsing.Parser | None = None
    required: bool = False


# Column specs for the three raw extracts, with the length limits and formats required by the typed tables.
ENTITY_CELLS = (
    RawColumnSpec("publicationdatetime", parser=parsing.registry_time, required=True),
    RawColumnSpec("lastupdatedate", parser=parsing.registry_time),
    RawColumnSpec("ns1_lei", 50),
    RawColumnSpec("ns1_legalname", 500),
    RawColumnSpec("ns1_othername", 500),
    RawColumnSpec("ns1_addresslineone", 100),
    RawColumnSpec("ns1_addresslinetwo", 100),
    RawColumnSpec("ns1_addresslinethree", 100),
    RawColumnSpec("ns1_addresslinefour", 100),
    RawColumnSpec("ns1_city", 100),
    RawColumnSpec("ns1_state", 100),
    RawColumnSpec("ns1_country", 100),
    RawColumnSpec("ns1_postcode", 20),
    RawColumnSpec("ns1_entitystatus", 100),
    RawColumnSpec("ns1_relatedlei", 50),
)
BLOCK_CELLS = (
    RawColumnSpec("block_trade_id", 50),
    RawColumnSpec("tradedatetime", parser=parsing.trade_date, required=True),
    RawColumnSpec("block_lei", 50),
    RawColumnSpec("legal_name", 500),
    RawColumnSpec("trade_type", 50),
    RawColumnSpec("tier", 100),
    RawColumnSpec("underlying_asset", 100),
    RawColumnSpec("asset_class", 100),
    RawColumnSpec("base_product", 100),
    RawColumnSpec("sub_product", 100),
    RawColumnSpec("upi", 100),
    RawColumnSpec("buy_or_sell", 10),
    RawColumnSpec("amount", parser=parsing.whole_number),
    RawColumnSpec("price", parser=parsing.number),
    RawColumnSpec("value", parser=parsing.number),
    RawColumnSpec("execution_type", 50),
    RawColumnSpec("trader_name", 100),
    RawColumnSpec("salesperson_name", 100),
    RawColumnSpec("settlement_depository", 50),
    RawColumnSpec("currency", 10),
    RawColumnSpec("trading_desk", 50),
)
ALLOCATION_CELLS = (
    RawColumnSpec("allocation_id", 50),
    RawColumnSpec("block_trade_id", 50),
    RawColumnSpec("amount", parser=parsing.number),
    RawColumnSpec("price", parser=parsing.number),
    RawColumnSpec("trade_type", 50),
    RawColumnSpec("settlement_depository", 50),
    RawColumnSpec("block_lei", 50),
    RawColumnSpec("allocation_lei", 50),
)

RAW_ENTITIES = _build_schema(line_no=LONG, **{spec.name: TEXT for spec in ENTITY_CELLS})
RAW_BLOCKS = _build_schema(**{spec.name: TEXT for spec in BLOCK_CELLS})
RAW_ALLOCATIONS = _build_schema(**{spec.name: TEXT for spec in ALLOCATION_CELLS})
EXTRACT_RECORDS = _build_schema(
    file_name=TEXT, extract_name=TEXT, record_no=LONG, record_text=TEXT
)
LINES = _build_schema(line=TEXT)

# Maps each descriptive column of the entity master to its source column in the registry.
REGISTRY_FIELDS = {
    "legalname": "ns1_legalname",
    "othername": "ns1_othername",
    "addresslineone": "ns1_addresslineone",
    "addresslinetwo": "ns1_addresslinetwo",
    "addresslinethree": "ns1_addresslinethree",
    "addresslinefour": "ns1_addresslinefour",
    "city": "ns1_city",
    "state": "ns1_state",
    "country": "ns1_country",
    "postcode": "ns1_postcode",
    "entitystatus": "ns1_entitystatus",
    "parent_lei": "ns1_relatedlei",
}

# Entity id column and id prefix for each of the bank's systems. The spellings are those the systems expect.
SYSTEM_IDS = {
    "backofficesystemid": "BO-",
    "tradingystemoneid": "T1-",
    "tradingystemtwoid": "T2-",
    "tradingystemthreeid": "T3-",
    "tradingystemfourid": "T4-",
}

# Typed table schemas. Columns are in export order because exported fields are matched by position.
MASTER = _build_schema(
    gmei_publicationdatetime=TIME,
    gmei_lastupdatedate=TIME,
    bank_entered_datetime=TIME,
    bank_last_update_datetime=TIME,
    lei=TEXT,
    **dict.fromkeys(REGISTRY_FIELDS, TEXT),
    **dict.fromkeys(SYSTEM_IDS, TEXT),
    uid=TEXT,
)
BLOCKS = _build_schema(
    tradedatetime=TIME,
    block_trade_id=TEXT,
    block_lei=TEXT,
    legal_name=TEXT,
    trade_type=TEXT,
    tier=TEXT,
    underlying_asset=TEXT,
    asset_class=TEXT,
    base_product=TEXT,
    sub_product=TEXT,
    upi=TEXT,
    buy_or_sell=TEXT,
    amount=INT,
    price=DOUBLE,
    value=DOUBLE,
    execution_type=TEXT,
    trader_name=TEXT,
    salesperson_name=TEXT,
    settlement_depository=TEXT,
    currency=TEXT,
    trading_desk=TEXT,
    transaction_location=TEXT,
    gmei_entered=TIME,
)
FUTURE_ALLOCATIONS = _build_schema(
    allocation_tradedatetime=TIME,
    block_trade_id=TEXT,
    amount=DOUBLE,
    price=DOUBLE,
    allocation_id=TEXT,
    trade_type=TEXT,
    settlement_depository=TEXT,
    block_lei=TEXT,
    allocation_lei=TEXT,
    settlement_date=TIME,
    settlement_confirm_number=INT,
    settlement_confirm_date=TIME,
    gmei_entered=TIME,
)
ALLOCATIONS = StructType(
    [*FUTURE_ALLOCATIONS, StructField("manual_lei", BooleanType())]
)

# Constraints on the stored tables: maximum string length per column (shared by all tables) and NOT NULL columns.
_RAW_LIMITS = {
    spec.name: spec.limit
    for spec in (*ENTITY_CELLS, *BLOCK_CELLS, *ALLOCATION_CELLS)
    if spec.limit
}
TEXT_LIMITS = {
    **_RAW_LIMITS,
    **{field: _RAW_LIMITS[source] for field, source in REGISTRY_FIELDS.items()},
    **dict.fromkeys(("lei", *SYSTEM_IDS), 50),
    "transaction_location": 100,
}
NOT_NULL = {
    "entity_master": ("gmei_publicationdatetime", "uid"),
    "block_trades": ("tradedatetime",),
    "trade_allocations": ("manual_lei",),
}

# The `transaction_location` value that marks a block as synthetic.
SYNTHETIC_LOCATION = "custom"
