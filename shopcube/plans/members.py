"""Members of the browsable attributes with their display order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.functions.dates import month_number
from shopcube.operators.ranking import distributed_row_number
from shopcube.plans.analysis import model_of

# Attributes whose calendar (or numeric) order differs from text order.
CALENDAR_ATTRIBUTES = ("order_status_code", "day", "month", "year", "quarter")


def dimension_members(spark: SparkSession, root: str) -> DataFrame:
    """Each attribute's distinct non-NULL values as text, numbered by text order
    (``position``) and by calendar or numeric order (``calendar_position``)."""
    model = model_of(spark, root)
    sources = {
        "order_status_code": model.order_dimension, "day": model.order_dimension,
        "month": model.order_dimension, "year": model.order_dimension,
        "quarter": model.order_dimension, "city": model.customer_dimension,
        "region": model.customer_dimension, "country": model.customer_dimension,
        "product_group": model.product_dimension, "product_code": model.product_dimension,
    }
    parts = [df.where(F.col(a).isNotNull())
               .select(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("member"))
               .distinct() for a, df in sources.items()]
    members = reduce(DataFrame.unionByName, parts)
    member = F.col("member")
    calendar_key = (F.when(F.col("attribute") == "month", month_number(member).cast("long"))
                    .when(F.col("attribute").isin(*CALENDAR_ATTRIBUTES), member.try_cast("long")))
    members = members.withColumn("_calendar", calendar_key)
    by_text = distributed_row_number(members, ["attribute"], [member], "position")
    by_calendar = distributed_row_number(by_text, ["attribute"],
                                         [F.col("_calendar").asc_nulls_last(), member],
                                         "_calendar_position")
    calendar = F.when(F.col("attribute").isin(*CALENDAR_ATTRIBUTES),
                      F.col("_calendar_position")).otherwise(F.col("position"))
    return by_calendar.select("attribute", "member", "position",
                              calendar.cast("int").alias("calendar_position"))
