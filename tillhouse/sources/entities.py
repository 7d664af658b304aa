"""The four source entities and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct from JSON keys, lowercasing the column names and keeping the original keys as metadata."""
    return StructType(
        [
            StructField(key.lower(), data_type, metadata={"json_key": key})
            for key, data_type in fields.items()
        ]
    )


def json_key(field: StructField) -> str:
    return field.metadata["json_key"]


def _strip_metadata(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _strip_metadata(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strip_metadata(data_type.elementType))
    return data_type


@dataclass(frozen=True, eq=False)
class Entity:
    """A source record type.

    Sales entities arrive as new and corrected records, which are appended to bronze. The others arrive
    as a ``full_extract`` that overwrites the table. ``source`` is the value of the source audit field.
    """

    name: str
    declared: StructType
    full_extract: bool
    source: str

    def __str__(self) -> str:
        return self.name

    @property
    def key(self) -> str:
        return self.declared.names[0]

    @property
    def columns(self) -> list[str]:
        return list(self.declared.names)

    @property
    def schema(self) -> StructType:
        return _strip_metadata(self.declared)


_AUDIT_FIELDS = {"source": TEXT, "ingestion_ts": TIMESTAMP}

_ADDRESS = record(
    address=TEXT,
    city=TEXT,
    state=TEXT,
    stateCode=TEXT,
    postalCode=INTEGER,
    coordinates=record(lat=NUMBER, lng=NUMBER),
    country=TEXT,
)

_REVIEW = record(
    rating=INTEGER, comment=TEXT, date=TIMESTAMP, reviewerName=TEXT, reviewerEmail=TEXT
)

ORDERS = Entity(
    "orders",
    record(
        order_id=TEXT,
        user_id=INTEGER,
        order_date=TIMESTAMP,
        currency=TEXT,
        total_amount_local=NUMBER,
        total_amount_usd=NUMBER,
        discount_amount=NUMBER,
        payment_method=TEXT,
        order_status=TEXT,
        **_AUDIT_FIELDS,
    ),
    full_extract=False,
    source="store_feed",
)

ORDER_ITEMS = Entity(
    "order_items",
    record(
        order_item_id=TEXT,
        order_id=TEXT,
        product_id=INTEGER,
        quantity=INTEGER,
        unit_price=NUMBER,
        discount_pct=INTEGER,
        final_price=NUMBER,
        order_date=TIMESTAMP,
        **_AUDIT_FIELDS,
    ),
    full_extract=False,
    source="store_feed",
)

USERS = Entity(
    "users",
    record(
        id=INTEGER,
        firstName=TEXT,
        lastName=TEXT,
        maidenName=TEXT,
        age=INTEGER,
        gender=TEXT,
        email=TEXT,
        phone=TEXT,
        username=TEXT,
        password=TEXT,
        birthDate=DATE,
        image=TEXT,
        bloodGroup=TEXT,
        height=NUMBER,
        weight=NUMBER,
        eyeColor=TEXT,
        hair=record(color=TEXT, type=TEXT),
        ip=TEXT,
        address=_ADDRESS,
        macAddress=TEXT,
        university=TEXT,
        bank=record(
            cardExpire=TEXT, cardNumber=INTEGER, cardType=TEXT, currency=TEXT, iban=TEXT
        ),
        company=record(department=TEXT, name=TEXT, title=TEXT, address=_ADDRESS),
        ein=TEXT,
        ssn=TEXT,
        userAgent=TEXT,
        crypto=record(coin=TEXT, wallet=NUMBER, network=TEXT),
        role=TEXT,
        **_AUDIT_FIELDS,
    ),
    full_extract=True,
    source="catalog_api",
)

PRODUCTS = Entity(
    "products",
    record(
        id=INTEGER,
        title=TEXT,
        description=TEXT,
        category=TEXT,
        price=NUMBER,
        discountPercentage=NUMBER,
        rating=NUMBER,
        stock=INTEGER,
        tags=ArrayType(TEXT),
        brand=TEXT,
        sku=TEXT,
        weight=INTEGER,
        dimensions=record(width=NUMBER, height=NUMBER, depth=NUMBER),
        warrantyInformation=TEXT,
        shippingInformation=TEXT,
        availabilityStatus=TEXT,
        reviews=ArrayType(_REVIEW),
        returnPolicy=TEXT,
        minimumOrderQuantity=INTEGER,
        meta=record(
            createdAt=TIMESTAMP, updatedAt=TIMESTAMP, barcode=INTEGER, qrCode=TEXT
        ),
        images=ArrayType(TEXT),
        thumbnail=TEXT,
        **_AUDIT_FIELDS,
    ),
    full_extract=True,
    source="catalog_api",
)

SALES_ENTITIES = (ORDERS, ORDER_ITEMS)
CATALOG_ENTITIES = (USERS, PRODUCTS)
ENTITIES = SALES_ENTITIES + CATALOG_ENTITIES
