"""Routing job configurations.

A configuration names a consumer (also the job name), a source topic, the
payload field to route on, the target prefix and, for closed routing, the
declared values.  Parameters can be built in code or read from a
configuration table; the table form is also validated as a DataFrame so that
every row gets a verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.functions.avro import MESSAGE_SCHEMA
from ferryline.operators.routing import normalize_values, split_value_set
from ferryline.sources.tables import read_configs, table_path

ROUTE_FIELDS = tuple(MESSAGE_SCHEMA.field_names)

REASON_UNKNOWN_FIELD = "unknown_field"
REASON_MISSING_PREFIX = "missing_prefix"


@dataclass(frozen=True)
class RouteSpec:
    """Parameters of one routing job."""

    consumer_id: str
    source_topic: str
    prefix: str
    field: str = "random"
    values: tuple[str, ...] | None = None  # None: open routing
    verify: bool = False
    performance: bool = False

    def __post_init__(self) -> None:
        if self.field not in ROUTE_FIELDS:
            raise ValueError(f"unknown routing field {self.field!r}; choose one of {ROUTE_FIELDS}")
        if self.prefix is None:
            raise ValueError("a routing job needs a target prefix")
        object.__setattr__(self, "values", normalize_values(self.values))

    @property
    def open(self) -> bool:
        return self.values is None

    @property
    def target_topics(self) -> tuple[str, ...] | None:
        return None if self.values is None else tuple(self.prefix + v for v in self.values)

    def as_open(self) -> "RouteSpec":
        return RouteSpec(self.consumer_id, self.source_topic, self.prefix, self.field, None, self.verify, self.performance)


def load_spec(spark: SparkSession, tables_dir: str, consumer_id: str) -> RouteSpec:
    """Read one configuration row by its exact consumer id."""
    rows = (
        read_configs(spark, table_path(tables_dir, "route_config"))
        .where(F.col("consumer_id") == F.lit(consumer_id))
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"expected one configuration for {consumer_id!r}, found {len(rows)}")
    r = rows[0]
    return RouteSpec(
        consumer_id=r["consumer_id"],
        source_topic=r["source_topic"],
        prefix=r["target_prefix"],
        field=r["field_name"],
        values=split_value_set(r["value_set"]),
        verify=bool(r["verify"]),
        performance=bool(r["performance"]),
    )


def declared_values(value_set: Column) -> Column:
    """Split at every comma, untrimmed, repeats removed in order of first appearance."""
    return F.when(value_set.isNotNull(), F.array_distinct(F.split(value_set, ",", -1)))


def validate_configs(configs: DataFrame) -> DataFrame:
    """One verdict row per configuration row.

    ``reason`` is ``unknown_field`` when the field is not exactly one of the
    record's fields, else ``missing_prefix`` when the prefix is NULL.
    ``declared_values`` and ``target_topics`` are arrays in the order typed.
    """
    field_ok = F.col("field_name").isin(list(ROUTE_FIELDS))
    reason = (
        F.when(~field_ok | F.col("field_name").isNull(), F.lit(REASON_UNKNOWN_FIELD))
        .when(F.col("target_prefix").isNull(), F.lit(REASON_MISSING_PREFIX))
    )
    values = declared_values(F.col("value_set"))
    topics = F.when(
        values.isNotNull() & F.col("target_prefix").isNotNull(),
        F.transform(values, lambda v: F.concat(F.col("target_prefix"), v)),
    )
    return configs.select(
        "consumer_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(F.col("value_set").isNull(), F.lit("open")).otherwise(F.lit("closed")).alias("mode"),
        values.alias("declared_values"),
        topics.alias("target_topics"),
        "source_topic",
        "target_prefix",
        "field_name",
        "verify",
        "performance",
    )
