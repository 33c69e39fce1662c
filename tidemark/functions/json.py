"""JSON column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def looks_like_object(text) -> Column:
    """True when ``text``, without outer white space, is braced like a JSON object.

    ``from_json`` accepts a valid object followed by junk and gives an empty
    string a row of nulls, so the shape is checked here as well.
    """
    c = F.col(text) if isinstance(text, str) else text
    t = F.btrim(c, F.lit(" \t\r\n"))
    return c.isNotNull() & t.startswith("{") & t.endswith("}")


def site_kpis_json(site_id="site_id", site_name="site_name", quantity="quantity",
                   order_count="order_count", sub_order_count="sub_order_count", gmv="gmv") -> Column:
    """Site KPIs as a JSON object under the dashboard's mixed-case keys.

    A null site name is written as JSON null rather than dropped.
    """
    body = F.to_json(F.struct(
        F.col(site_id).alias("site_id"),
        F.col(site_name).alias("site_name"),
        F.col(quantity).alias("quantity"),
        F.col(order_count).alias("orderCount"),
        F.col(sub_order_count).alias("subOrderCount"),
        F.col(gmv).alias("gmv"),
    ), {"ignoreNullFields": "false"})
    return body


def late_average_message(key="t_id", average="average_ms") -> Column:
    """The late-data monitor's text: ``id: <key>|average_timestamp: <n>``."""
    return F.concat(F.lit("id: "), F.col(key), F.lit("|average_timestamp: "), F.col(average).cast("string"))
