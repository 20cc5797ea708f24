"""Explicit schemas for events, messages and metrics. Schemas are never inferred from data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

PRICE_TYPE = "decimal(18,6)"
EXACT_COST_TYPE = "decimal(38,6)"

EVENT_COLUMNS = (
    "event_id",
    "event_time",
    "event_type",
    "user_id",
    "ad_id",
    "campaign_id",
    "cost_per_click",
)
EVENT_SCHEMA = (
    "event_id string, event_time timestamp, event_type string, user_id string, "
    f"ad_id string, campaign_id string, cost_per_click {PRICE_TYPE}"
)

# Maps each event column to its JSON field in the message payload.
MESSAGE_FIELDS = {
    name: "timestamp" if name == "event_time" else name for name in EVENT_COLUMNS
}

# Event CSV files have no timestamp column; it is added when they are loaded or published.
CSV_COLUMNS = tuple(name for name in EVENT_COLUMNS if name != "event_time")
CSV_SCHEMA = (
    "event_id string, event_type string, user_id string, "
    f"ad_id string, campaign_id string, cost_per_click {PRICE_TYPE}"
)

# These columns identify a message. Sorting by them gives arrival order.
ARRIVAL_COLUMNS = ("broker_time", "partition_id", "msg_offset")
ARRIVAL_SCHEMA = "partition_id bigint, msg_offset bigint, broker_time timestamp"
MESSAGE_SCHEMA = f"{ARRIVAL_SCHEMA}, msg_key binary, msg_value binary"
EVENT_WITH_ARRIVAL_SCHEMA = f"{ARRIVAL_SCHEMA}, {EVENT_SCHEMA}"

GROUP_OFFSET_SCHEMA = "group_id string, partition_id bigint, next_offset bigint"
RATE_CARD_SCHEMA = f"ad_id string, campaign_id string, cpc {PRICE_TYPE}"
BOOKING_SCHEMA = "booking_id bigint, campaign_id string, first_date date, last_date date, budget decimal(14,2)"

MEASURE_TYPES = {
    "clicks": "bigint",
    "impressions": "bigint",
    "cost": "double",
    "interactions": "bigint",
    "ctr": "double",
}
MEASURE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MEASURE_TYPES.items())

# Unrounded, additive measures that can be summed without losing precision.
SUMS_SCHEMA = (
    f"clicks bigint, impressions bigint, cost {EXACT_COST_TYPE}, interactions bigint"
)


@dataclass(frozen=True)
class Level:
    """A metric grain. Stored measure columns are prefixed with its name, e.g. ``ad_clicks``."""

    name: str
    ids: tuple[str, ...]

    @property
    def totals_schema(self) -> str:
        id_fields = [f"{name} string" for name in self.ids]
        measure_fields = [
            f"{self.name}_{name} {dtype}" for name, dtype in MEASURE_TYPES.items()
        ]
        return ", ".join(id_fields + measure_fields)

    @property
    def delta_schema(self) -> str:
        """Schema of a delta row: one batch's metric increments for one campaign or ad."""
        return f"{self.totals_schema}, batch_time timestamp"

    @property
    def delta_columns(self) -> list[str]:
        return [
            *self.ids,
            *(f"{self.name}_{name}" for name in MEASURE_TYPES),
            "batch_time",
        ]

    def add_prefix(self, metrics: DataFrame) -> DataFrame:
        return metrics.withColumnsRenamed(
            {name: f"{self.name}_{name}" for name in MEASURE_TYPES}
        )

    def drop_prefix(self, metrics: DataFrame) -> DataFrame:
        return metrics.withColumnsRenamed(
            {f"{self.name}_{name}": name for name in MEASURE_TYPES}
        )


CAMPAIGN = Level("campaign", ("campaign_id",))
AD = Level("ad", ("campaign_id", "ad_id"))
LEVELS = (CAMPAIGN, AD)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns by name to match the given schema."""
    return df.to(StructType.fromDDL(schema))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_struct = lit(None).cast(StructType.fromDDL(schema))
    return spark.range(0).select(null_struct.alias("row")).select("row.*").limit(0)
