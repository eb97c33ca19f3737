"""Declared shapes of the sell-out entities.

The sale is the entity that is loaded.  Its stored form is the target
table: ``id`` is the key, the three texts hold at most 100 characters and
money is ``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The seven sale fields, in their declared order.
SALE_COLUMNS = ["id", "product_name", "customer_name", "sale_date", "quantity", "sale_amount", "store_location"]
TEXT_COLUMNS = ["product_name", "customer_name", "store_location"]

# Stored sale row (the target table).
SALE_TABLE_SCHEMA = StructType(
    [
        StructField("id", LongType(), True),
        StructField("product_name", StringType(), True),
        StructField("customer_name", StringType(), True),
        StructField("sale_date", TimestampNTZType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("sale_amount", DecimalType(10, 2), True),
        StructField("store_location", StringType(), True),
    ]
)

# Sale as declared for captured ERP records: texts stay text, the amount is
# any number, the quantity a whole number within int.
SALE_RECORD_SCHEMA = StructType(
    [
        StructField("id", LongType(), True),
        StructField("product_name", StringType(), True),
        StructField("customer_name", StringType(), True),
        StructField("sale_date", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("sale_amount", DoubleType(), True),
        StructField("store_location", StringType(), True),
    ]
)

# Product-keyed sale with a timestamp; every field required.
KEYED_SALE_SCHEMA = StructType(
    [
        StructField("sale_id", StringType(), False),
        StructField("product_id", StringType(), False),
        StructField("sale_date", TimestampNTZType(), False),
        StructField("quantity", DoubleType(), False),
    ]
)

# Nested client document: client -> stores -> ERP names and intake methods.
METHOD_TYPE = StructType(
    [
        StructField("tipo_metodo", StringType(), True),
        StructField("configuracao", MapType(StringType(), StringType(), True), True),
    ]
)
STORE_TYPE = StructType(
    [
        StructField("loja_id", StringType(), True),
        StructField("nome_loja", StringType(), True),
        StructField("endereco", StringType(), True),
        StructField("cidade", StringType(), True),
        StructField("estado", StringType(), True),
        StructField("erps", ArrayType(StringType(), True), True),
        StructField("metodos", ArrayType(METHOD_TYPE, True), True),
    ]
)
CLIENT_DOCUMENT_SCHEMA = StructType(
    [
        StructField("cliente_id", StringType(), True),
        StructField("nome", StringType(), True),
        StructField("contato", StringType(), True),
        StructField("email", StringType(), True),
        StructField("telefone", StringType(), True),
        StructField("lojas", ArrayType(STORE_TYPE, True), True),
    ]
)
