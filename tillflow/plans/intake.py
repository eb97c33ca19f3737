"""Collect the sales of every registered store in the way that the client registry names.

A store with an API is asked for its sales; a store with an FTP or SFTP account
leaves CSV files in its own folder of the landing area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillflow.plans import common as C
from tillflow.plans.loads import fetch_answers, load_bound_records
from tillflow.schemas import SALE_COLUMNS
from tillflow.sources import responses as R

NEEDED_SETTINGS = {"api": ("url", "token"), "ftp": ("host", "user", "password"), "sftp": ("host", "user", "password")}

# Files start with the column names.  An empty field is NULL and a quoted empty one is empty text.
CSV_FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
NUMBER_TYPES = {"id": "bigint", "quantity": "bigint", "sale_amount": "double"}


def plain(c: Column | str) -> Column:
    return F.lower(F.trim(c))


def choose_methods(registry: DataFrame) -> DataFrame:
    """``cliente_id, loja_id, method, url, token, problem`` of each registered store.

    The method is the store's first that has all the settings it needs.  A store
    can't be collected, and ``problem`` says why, if it has no key (``key``),
    if the registry holds its key more than once (``repeated``) or if no method
    is usable (``method``).
    """

    def usable(m: Column) -> Column:
        complete = F.lit(False)
        for name, settings in NEEDED_SETTINGS.items():
            own = plain(m["tipo_metodo"]) == name
            for setting in settings:
                own = own & m["configuracao"][setting].isNotNull()
            complete = complete | F.coalesce(own, F.lit(False))
        return complete

    stores = registry.select("cliente_id", F.explode("lojas").alias("s"))
    stores = stores.select("cliente_id", plain("s.loja_id").alias("loja_id"), F.get(F.filter("s.metodos", usable), F.lit(0)).alias("m"))
    repeated = stores.groupBy("loja_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("loja_id", F.lit(True).alias("repeated"))
    problem = (
        F.when(F.coalesce("loja_id", F.lit("")) == "", "key").when(F.col("repeated"), "repeated").when(F.col("m").isNull(), "method")
    )
    settings = F.col("m.configuracao")
    return stores.join(repeated, "loja_id", "left").select(
        "cliente_id", "loja_id", plain("m.tipo_metodo").alias("method"), settings["url"].alias("url"), settings["token"].alias("token"),
        problem.alias("problem"),
    )


def read_store_files(spark: SparkSession, landing: str) -> DataFrame:
    """Sales from ``<landing>/loja_id=<key>/*.csv``, bound like API records (see ``bind_sale_records``).

    A file with other columns, or a line with too many or too few fields, fails the job.
    """
    schema = StructType()
    for name in [*SALE_COLUMNS, "loja_id"]:
        schema.add(name, StringType())
    # Only a field of this very character would be taken for NULL; empty text stays text.
    options = CSV_FORMAT | {"multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false", "nullValue": "\u0000", "emptyValue": ""}
    rows = spark.read.schema(schema).options(**options).csv(landing)
    typed = {name: F.col(name).try_cast(kind) for name, kind in NUMBER_TYPES.items()}
    bad = [F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name)) for name, value in typed.items()]
    columns = [typed.get(name, F.col(name)).alias(name) for name in SALE_COLUMNS]
    return rows.select("loja_id", *columns, F.array_compact(F.array(*bad)).alias("bad_fields"))


def collect_records(spark: SparkSession, stores: DataFrame, landing: str, addresses_per_task: int = 100) -> DataFrame:
    """The records that ``stores`` deliver, with ``loja_id``; kept in the checkpoint folder.

    Fails if an address doesn't answer with a JSON array or a file can't be read.
    A store that left no files has no records.
    """
    asked = stores.where("method = 'api'").select("loja_id", "url", "token").orderBy("loja_id").collect()
    answers = fetch_answers(spark, [s["url"] for s in asked], addresses_per_task, [s["token"] for s in asked])
    names = spark.createDataFrame([(n, s["loja_id"]) for n, s in enumerate(asked, 1)], "fetch_id long, loja_id string")
    elements = R.capture_elements(answers, deduplicate=False)
    records = R.bind_sale_records(elements).join(names, "fetch_id").select("loja_id", *SALE_COLUMNS, "bad_fields")
    by_file = stores.where("method != 'api'")
    if not by_file.isEmpty():
        records = records.unionByName(read_store_files(spark, landing).join(by_file, "loja_id", "left_semi"))
    return records.checkpoint(eager=True)


def load_registered_stores(
    spark: SparkSession, registry: DataFrame, landing: str, target, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS,
    quarantine_root: str | None = None,
) -> DataFrame:
    """Collect all registered stores and append their new sales to ``target`` in one publish; return these.

    Everything is read before anything is appended, so a delivery that can't be
    read fails the run and leaves the target as it was.  All records are loaded
    together, as by :func:`~tillflow.plans.loads.load_captures`.  Rejected ones
    go to ``quarantine_root`` with their reasons, and stores that can't be
    collected to its folder ``stores``.  A sale that several stores deliver
    counts for the first of them.
    """
    stores = choose_methods(registry).checkpoint(eager=True)
    if quarantine_root is not None:
        missed = stores.where("problem IS NOT NULL").select("cliente_id", "loja_id", "problem")
        missed.write.mode("errorifexists").parquet(f"{quarantine_root}/stores")
    stores = stores.where("problem IS NULL")
    records = collect_records(spark, stores, landing)
    result = load_bound_records(spark, records, target, as_of, lookback_days, quarantine_root)
    appended = target.read_batch(result.batch)
    owners = records.join(appended.select("id"), "id", "left_semi").groupBy("id").agg(F.min("loja_id").alias("loja_id"))
    owned = appended.join(owners, "id").join(stores.select("cliente_id", "loja_id", "method"), "loja_id")
    return owned.select("id", "cliente_id", "loja_id", "method", *SALE_COLUMNS[1:])
