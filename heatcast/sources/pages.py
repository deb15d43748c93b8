"""Saved meter API pages: JSON ``{"data": [{"startTime", "value", ...}], ...}``.

Values arrive as JSON numbers or as text.  Element values are read as
VARIANT so that a JSON number is taken as a number while text must be a
plain decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatcast.functions.numeric import parse_plain_decimal
from heatcast.functions.timeparse import parse_iso_instant

ELEMENT = T.StructType([T.StructField("startTime", T.StringType()), T.StructField("value", T.VariantType())])
DATA_TYPE = T.ArrayType(ELEMENT)

NUMERIC_VARIANT = r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"


def element_number(value):
    """Number of a JSON element value: JSON numbers as they are, text only if plain decimal."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.rlike(NUMERIC_VARIANT), F.try_variant_get(value, "$", "double"))
        .when(kind == F.lit("STRING"), parse_plain_decimal(F.try_variant_get(value, "$", "string")))
    )


def page_data(body):
    """The ``data`` list of a page body, typed; NULL when the body is not JSON or has no list.

    The body is parsed once, into VARIANT, and the list is cast from it.
    """
    return F.try_variant_get(F.try_parse_json(body), "$.data", DATA_TYPE.simpleString())


def page_status(pages: DataFrame) -> DataFrame:
    """Each page with its ``data`` list and a reason when it yields no rows."""
    parsed = pages.withColumn("_doc", F.try_parse_json("body"))
    parsed = parsed.withColumn("data", F.try_variant_get(F.col("_doc"), "$.data", DATA_TYPE.simpleString()))
    reason = (
        F.when(F.col("_doc").isNull(), F.lit("invalid_json"))
        .when(F.col("data").isNull(), F.lit("no_data"))
        .when(F.size("data") == 0, F.lit("empty_data"))
    )
    return parsed.withColumn("reason", reason).drop("_doc")


def page_readings(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed reading per good element of every page, repeats kept; ``keep`` names page columns to carry along.

    Pages are not filtered on their status first: a NULL or empty list
    explodes to no rows anyway, and a filter on the parsed body would make
    Spark parse every page twice.
    """
    elems = pages.select("page_id", "meter_id", *keep, F.posexplode(page_data(F.col("body"))).alias("pos", "e"))
    out = elems.select(
        "page_id", "meter_id", (F.col("pos") + 1).cast("int").alias("pos"),
        parse_iso_instant(F.col("e.startTime")).alias("reading_time"),
        element_number(F.col("e.value")).alias("load"), *keep,
    )
    return out.where(F.col("reading_time").isNotNull() & F.col("load").isNotNull() & ~F.isnan("load"))


def latest_page_readings(pages: DataFrame) -> DataFrame:
    """One reading per meter and instant: of several pages that hold it, the one fetched last."""
    order = F.struct("fetched_at", "page_id", "pos", "load")
    return page_readings(pages, keep=("fetched_at",)).groupBy("meter_id", "reading_time").agg(F.max_by("load", order).alias("load"))


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages that yield no rows, with ``page_id`` and the reason.

    Each page becomes a list of zero or one refused entries that is then
    exploded; a filter on the reason would instead make Spark parse every
    page body twice (once for the filter, once for the output).
    """
    refused = F.when(F.col("reason").isNotNull(), F.struct("page_id", "meter_id", "reason"))
    return page_status(pages).select(F.explode(F.array_compact(F.array(refused))).alias("q")).select("q.*")
