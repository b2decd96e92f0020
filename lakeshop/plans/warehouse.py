"""The warehouse: two type-2 dimensions with stages, two facts and the mart.

Loading follows the daily rhythm: Silver changes go to each dimension's
stage, the stage is merged into a new dimension snapshot and then emptied;
Silver orders and lines are appended to the facts after key, NOT NULL and
width checks; the mart is recomputed from the facts and the newest
snapshots and stored partitioned by order year.  A stage may hold many
days (a catch-up): the merge applies them in date order in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop import schemas
from lakeshop.operators import corrections as CO
from lakeshop.operators import erasure as ER
from lakeshop.operators import facts as FA
from lakeshop.operators import mart as MA
from lakeshop.operators import scd2
from lakeshop.plans import storage
from lakeshop.plans.daily import run_concurrently, write_silver
from lakeshop.session import materialize


def stage_schema(silver_columns: list[str], silver: DataFrame) -> T.StructType:
    by_name = {f.name: f for f in silver.schema.fields}
    cols = silver_columns + [c for c in schemas.SILVER_LINEAGE if c in by_name]
    return T.StructType([T.StructField(c, by_name[c].dataType) for c in cols])


# Declarations of the warehouse tables: name -> (schema, primary key).
TABLES = {
    "dim_customer": (schemas.DIM_CUSTOMER, "customer_sk"),
    "dim_product": (schemas.DIM_PRODUCT, "product_sk"),
    "fact_orders": (schemas.FACT_ORDERS, "order_id"),
    "fact_order_details": (schemas.FACT_ORDER_DETAILS, "order_details_id"),
}


def _ddl_type(f: T.StructField) -> str:
    return f.dataType.simpleString()


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def create_warehouse(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Declare the namespace, two dimensions, their stages and two facts.

    Tables are Parquet tables at fixed locations under ``location``.  Spark
    forgets NOT NULL on such tables, so required columns are also named in the
    property ``required_columns``; they, keys and widths are enforced by the
    load's checks, and are listed in the returned catalogue.  Tables
    that an earlier call declared are declared anew; a table of the same name
    that was made otherwise raises ``ValueError`` and is left alone.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{storage.join(location, database)}'")
    stage_extra = [T.StructField("stage_seq", T.LongType(), False)]
    decl = dict(TABLES)
    decl["stage_dim_customer"] = (T.StructType(stage_extra + [
        f for f in schemas.DIM_CUSTOMER.fields if f.name != "customer_sk"]), "stage_seq")
    decl["stage_dim_product"] = (T.StructType(stage_extra + [
        f for f in schemas.DIM_PRODUCT.fields if f.name != "product_sk"]), "stage_seq")
    rows = []
    for name, (schema, key) in decl.items():
        cols = ", ".join(f"`{f.name}` {_ddl_type(f)}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields)
        required = ",".join(f.name for f in schema.fields if not f.nullable)
        if spark.catalog.tableExists(f"{database}.{name}"):
            if table_properties(spark, f"{database}.{name}").get("declared_by") != "lakeshop":
                raise ValueError(f"{database}.{name} exists and was not declared by this function")
            spark.sql(f"DROP TABLE {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} ({cols}) USING parquet "
                  f"LOCATION '{storage.join(location, database, name)}' TBLPROPERTIES ('declared_by' = 'lakeshop', "
                  f"'required_columns' = '{required}')")
        for i, f in enumerate(schema.fields, start=1):
            width = schemas.width_of(f.name) if isinstance(f.dataType, T.StringType) else None
            rows.append((name, i, f.name, _ddl_type(f), f.nullable and f.name != key,
                         f.name == key, width))
    out = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()), T.StructField("primary_key", T.BooleanType()),
        T.StructField("max_length", T.IntegerType()),
    ])
    return spark.createDataFrame(rows, out)


def batch_digests(rows: DataFrame, batch: list[str]) -> DataFrame:
    """The number of rows of every batch and a digest of their values, whatever their order."""
    values = F.xxhash64(*[F.col(c) for c in sorted(rows.columns)])
    return rows.groupBy(*batch).agg(F.count("*").alias("rows"), F.sum(values.cast("decimal(38,0)")).alias("digest"))


class Warehouse:
    """Warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, guarded: bool = True):
        self.spark = spark
        self.root = root
        self.guarded = guarded
        self.dims = {
            "customer": (scd2.CUSTOMER_DIM, SnapshotOf(spark, storage.join(root, "dim_customer"), scd2.CUSTOMER_DIM)),
            "product": (scd2.PRODUCT_DIM, SnapshotOf(spark, storage.join(root, "dim_product"), scd2.PRODUCT_DIM)),
        }
        self.mart_path = storage.join(root, "sales_mart")

    # dimensions -------------------------------------------------------
    def stage(self, which: str, silver: DataFrame) -> storage.StageTable:
        cols = schemas.SILVER_CUSTOMER_COLUMNS if which == "customer" else schemas.SILVER_PRODUCT_COLUMNS
        return storage.StageTable(self.spark, storage.join(self.root, f"stage_dim_{which}"),
                                  stage_schema(cols, silver))

    def merge_dimension(self, which: str, silver: DataFrame) -> int:
        """Stage Silver changes, merge the stage into a new snapshot, empty the stage.

        Each snapshot records the stage files it consumed.  If a run stopped
        after writing the snapshot but before emptying the stage, the next
        run finds those files recorded and empties the stage first, so no
        change is merged twice.  Guarded merges also record which file
        batches a snapshot holds, with a digest of their rows, and skip them if
        they are brought again unchanged; a corrected batch is merged.  Changes
        that break a key or width rule fail the merge before it does anything.
        """
        spec, snaps = self.dims[which]
        FA.check_load_rules(silver, spec.key, spec.table)
        batch = ["ingestion_date", "batch_name"]
        remembered = self.guarded and set(batch) <= set(silver.columns)
        merged_path = storage.join(self.root, f"merged_batches_{which}")
        if remembered:
            brought = materialize(batch_digests(silver, batch))
            merged_before = storage.read_parquet(self.spark, merged_path, T.StructType(
                [*brought.schema.fields, T.StructField("snapshot", T.LongType())]))
            new = brought.join(merged_before.where(F.col("snapshot") <= snaps.latest_id()), brought.columns, "left_anti")
            silver = silver.join(new.select(*batch), batch, "left_semi")
        stage = self.stage(which, silver)
        left_over = stage.fingerprint()
        if left_over and left_over == snaps.latest_source():
            stage.truncate()
        stage.append(silver)
        if remembered:
            # Beside those of a run that staged its batches and stopped before merging them.
            new.coalesce(1).write.mode("append").parquet(
                storage.join(merged_path, f"snapshot={snaps.latest_id() + 1}"))
        merged = scd2.scd2_merge(snaps.read(), stage.read(), spec, guarded=self.guarded)
        sid = snaps.write(merged, source=stage.fingerprint())
        stage.truncate()
        return sid

    def dimension(self, which: str, stored: bool = False) -> DataFrame:
        spec, snaps = self.dims[which]
        snap = snaps.read()
        return snap if stored else scd2.as_table(snap, spec)

    def erase_deleted_customers(self, silver_path: str) -> None:
        """Erase deleted customers' personal data from the dimension and from Silver.

        A new snapshot without the data comes first, so readers always find a
        whole one; older snapshots and the Silver dates that hold such data are
        then written anew.  After a stop, a second run does what is left; when
        nothing is left, it writes nothing.
        """
        _, snaps = self.dims["customer"]
        deleted = materialize(ER.deleted_customers(snaps.read()))
        snapshots = snaps.finished()
        if snapshots and not ER.with_personal_data(snaps.read(), deleted).isEmpty():
            snaps.write(ER.erase_personal_data(snaps.read(), deleted), source=snaps.latest_source())
        for sid in snapshots:
            versions = snaps.read(sid)
            if not ER.with_personal_data(versions, deleted).isEmpty():
                snaps.rewrite(sid, materialize(ER.erase_personal_data(versions, deleted)))
        if storage.exists(self.spark, silver_path):
            silver = self.spark.read.parquet(silver_path)
            days = ER.with_personal_data(silver, deleted).select("ingestion_date").distinct()
            rows = materialize(ER.erase_personal_data(silver.join(days, "ingestion_date", "left_semi"), deleted))
            per_day = {r["ingestion_date"]: r["count"] for r in rows.groupBy("ingestion_date").count().collect()}
            if per_day:
                write_silver(rows, silver_path, "customers", rows_per_day=per_day)

    # facts ------------------------------------------------------------
    def _fact_versions(self, which: str) -> list[str]:
        """Folders of a fact, oldest first: the first one, then each finished correction."""
        name = f"fact_{which}"
        corrected = [d for d in storage.list_dirs(self.spark, self.root) if d.startswith(f"{name}_corrected=")
                     and storage.exists(self.spark, storage.join(self.root, d, "_SUCCESS"))]
        return [storage.join(self.root, d) for d in [name, *sorted(corrected)]]

    def fact_path(self, which: str) -> str:
        """Where the rows of a fact lie now."""
        return self._fact_versions(which)[-1]

    def fact(self, which: str) -> DataFrame:
        schema = schemas.FACT_ORDERS if which == "orders" else schemas.FACT_ORDER_DETAILS
        return storage.read_parquet(self.spark, self.fact_path(which), schema)

    def append_fact(self, which: str, silver: DataFrame) -> None:
        """Append first arrivals of keys the fact lacks, after the load checks."""
        schema, key = ((schemas.FACT_ORDERS, "order_id") if which == "orders"
                       else (schemas.FACT_ORDER_DETAILS, "order_details_id"))
        new_rows = FA.rows_to_append(self.fact(which), silver, key, schema)
        storage.write_parquet(new_rows, self.fact_path(which), mode="append")

    def correct_orders(self, corrections: DataFrame) -> None:
        """Write the order fact anew with corrected orders replaced.

        Readers go over to the new folder once it is complete, so a stop before
        that leaves the fact as it was.
        """
        n = len(self._fact_versions("orders"))
        storage.write_parquet(CO.apply_corrections(self.fact("orders"), corrections),
                              storage.join(self.root, f"fact_orders_corrected={n:08d}"), overwrite="static")

    # mart -------------------------------------------------------------
    def build_mart(self, versions: str = "as_of") -> DataFrame:
        return MA.sales_mart(self.fact("orders"), self.fact("order_details"),
                             self.dimension("product"), self.dimension("customer"), versions)

    def refresh_mart(self, versions: str = "as_of") -> None:
        """Recompute the mart in full and replace the stored one."""
        storage.write_parquet(self.build_mart(versions), self.mart_path,
                              partition_by=["order_year"], overwrite="static")

    def mart(self) -> DataFrame:
        return self.spark.read.parquet(self.mart_path)

    # the whole load ---------------------------------------------------
    def load(self, customers: DataFrame, products: DataFrame, orders: DataFrame,
             order_details: DataFrame, versions: str = "as_of") -> None:
        """Merge both dimensions and append both facts (independent, so at the
        same time), then refresh the mart from all four."""
        run_concurrently([
            lambda: self.merge_dimension("customer", customers),
            lambda: self.merge_dimension("product", products),
            lambda: self.append_fact("orders", orders),
            lambda: self.append_fact("order_details", order_details),
        ])
        self.refresh_mart(versions)

    def changes_by_day(self) -> DataFrame:
        """What each landing date added: ``feed_date`` and one count per kind of change.

        A version starts with the date whose merge opened it and ends a second
        before the date that closed it, and a fact row keeps its landing date,
        so one load of many dates is accounted for without loading them singly.
        Days without changes are absent; counts of other kinds are NULL.  Holds for guarded
        merges, where at most one version of a key is active.
        """
        out = None
        for which in ("orders", "order_details"):
            day = self.fact(which).select(F.col("ingestion_date").alias("feed_date"), F.lit(f"{which}_appended").alias("kind"))
            out = day if out is None else out.unionByName(day)
        for which in self.dims:
            closed = F.when(F.col("active_flag") == 0, F.col("record_end_ts") + F.expr("INTERVAL 1 SECOND"))
            days = self.dimension(which).select(F.explode(F.array(
                F.struct(F.to_date("record_start_ts").alias("feed_date"), F.lit(f"{which}_versions_opened").alias("kind")),
                F.struct(F.to_date(closed).alias("feed_date"), F.lit(f"{which}_versions_closed").alias("kind")))).alias("c"))
            out = out.unionByName(days.select("c.*").where("feed_date IS NOT NULL"))
        return out.groupBy("feed_date").pivot("kind", [
            "orders_appended", "order_details_appended", *[f"{which}_versions_{change}" for which in self.dims
                                                           for change in ("opened", "closed")]]).count()

    def counts(self) -> DataFrame:
        parts = [
            ("dim_customer", self.dimension("customer")),
            ("dim_product", self.dimension("product")),
            ("fact_orders", self.fact("orders")),
            ("fact_order_details", self.fact("order_details")),
            ("sales_mart", self.mart()),
        ]
        out = None
        for name, df in parts:
            c = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            out = c if out is None else out.unionByName(c)
        return out


class DeclaredWarehouse(Warehouse):
    """A warehouse whose tables are declared in the session's catalogue.

    Each load writes new dimension snapshots and fact rows below the declared
    tables' own folder.  When all of it is done and checked, the tables are
    pointed at the new state; until then they show the former one.
    """

    def __init__(self, spark: SparkSession, database: str, root: str, guarded: bool = True):
        super().__init__(spark, root, guarded)
        self.database = database
        self.catalogue = create_warehouse(spark, database, root)
        self.publish()

    def load(self, *feeds: DataFrame, versions: str = "as_of") -> None:
        super().load(*feeds, versions=versions)
        self.publish()

    def publish(self) -> None:
        """Show the newest finished state of every table."""
        places = {f"dim_{which}": snaps.latest_path() for which, (_, snaps) in self.dims.items()}
        places |= {f"fact_{which}": self.fact_path(which) for which in ("orders", "order_details")}
        for name, place in places.items():
            if place is not None:
                self.spark.sql(f"ALTER TABLE {self.database}.{name} SET LOCATION '{place}'")
        for name in (*places, "stage_dim_customer", "stage_dim_product"):
            self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def profile(self) -> DataFrame:
        """Rows, NULLs and greatest text length of every column, one scan per table."""
        out = None
        for name in TABLES:
            table = self.spark.table(f"{self.database}.{name}")
            required = table_properties(self.spark, f"{self.database}.{name}")["required_columns"].split(",")
            columns = [F.struct(
                F.lit(f.name).alias("column_name"), F.lit(f.name in required).alias("required"), F.count("*").alias("rows"),
                F.count_if(F.col(f.name).isNull()).alias("nulls"),
                (F.max(F.char_length(f.name)) if f.dataType == T.StringType() else F.lit(None)).cast("int").alias("max_length"),
            ) for f in table.schema.fields]
            profile = table.agg(F.array(*columns).alias("columns")).select(
                F.lit(name).alias("table_name"), F.explode("columns").alias("c")).select("table_name", "c.*")
            out = profile if out is None else out.unionByName(profile)
        return out


class SnapshotOf(storage.SnapshotTable):
    """Snapshots of one dimension, with its stored schema."""

    def __init__(self, spark: SparkSession, root: str, spec: scd2.DimensionSpec):
        super().__init__(spark, root, spec.stored)


def drain_stage(stage: storage.StageTable, merge) -> None:
    """Read all pending changes, hand them to ``merge``, then empty the stage."""
    merge(stage.read())
    stage.truncate()


def materialize_mart(mart: DataFrame, path: str) -> None:
    """Store the mart for later reads, partitioned by order year; a refresh reruns it."""
    storage.write_parquet(mart, path, partition_by=["order_year"], overwrite="static")
