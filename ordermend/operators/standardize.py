"""Standardize and repair raw export fields into candidate values.

Every operator adds candidate columns beside the raw ones and keeps the raw text, because the
change log compares the two. All work is done with built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermend.functions import columns as C
from ordermend.operators.few_matches import with_marks
from ordermend.sources.master import ProductMaster, as_master


def parse_order_dates(df: DataFrame, src: str = "order_date", out: str = "ordered_at") -> DataFrame:
    """Add ``ordered_at`` (timestamp_ntz) parsed from either accepted text form, else NULL."""
    return df.withColumn(out, C.parse_order_time(src))


def standardize_order_fields(df: DataFrame) -> DataFrame:
    """Add ``status_n``, ``email_n`` and ``country_n``: the order-level candidate values."""
    return df.withColumns({
        "status_n": C.normalize_status("status"),
        "email_n": C.normalize_email("customer_email"),
        "country_n": C.map_country("country"),
    })


def standardize_line_fields(df: DataFrame) -> DataFrame:
    """Add ``city_n``, ``qty_n``, ``price_n`` and ``name_n``: the line-level candidate values."""
    return df.withColumns({
        "city_n": C.blank_to_null("city"),
        "qty_n": C.parse_quantity("quantity"),
        "price_n": C.parse_price("unit_price"),
        "name_n": F.trim(F.col("customer_name")),
    })


def enrich_from_master(df: DataFrame, master: ProductMaster | DataFrame) -> DataFrame:
    """Add ``sku_known``, ``master_name`` and ``master_category`` by exact, untrimmed sku.

    A master below the session's broadcast threshold in bytes is sent to every task, so the big
    side isn't shuffled for this lookup. NULL and empty skus match nothing.
    """
    m = as_master(master)
    lookup = m.df.where(F.col("sku") != F.lit("")).select(
        F.col("sku").alias("_m_sku"),
        F.col("product_name").alias("master_name"),
        F.col("category").alias("master_category"),
    )
    joined = df.join(lookup, F.col("sku") == F.col("_m_sku"), "left")
    return joined.withColumn("sku_known", F.col("_m_sku").isNotNull()).drop("_m_sku")


def order_votes(df: DataFrame, order_col: str = "order_id", email_col: str = "email_n") -> DataFrame:
    """The e-mail of each order that has a line without one and whose other lines agree. Reads two
    columns, and only lines of orders that may lack an e-mail move; the result is small as a rule."""
    email, order = F.col(email_col), F.xxhash64(order_col)
    lines = df.where(F.col(order_col).isNotNull()).select(order_col, email_col)
    return (
        with_marks(lines, order, lines.where(email.isNull()), order).where("_marked").groupBy(order_col)
        .agg(F.min(email_col).alias("_lo"), F.max(email_col).alias("_hi"), F.count_if(email.isNull()).alias("_missing"))
        .where((F.col("_missing") > 0) & (F.col("_lo") == F.col("_hi")))
        .select(F.concat(F.lit("o"), F.col(order_col)).alias("_vote_key"), F.col("_lo").alias("_vote_email"))
    )


def recover_order_email(df: DataFrame, order_col: str = "order_id", email_col: str = "email_n",
                        out: str = "email_final", flag: str = "email_recovered",
                        row_col: str = "src_row", votes: DataFrame | None = None) -> DataFrame:
    """Fill a missing e-mail from its order when the order's other lines agree on one address.

    Votes come from every row of the order (copies and later-rejected rows included); blank
    lines do not vote; rows without an order id never recover; an existing e-mail is never
    replaced. ``votes`` may hold the result of ``order_votes`` over the same rows.

    Spark sends a small table of votes to the rows; otherwise the rows are spread by their own
    number where they need no vote, so that none pile up in one task.
    """
    order, email = F.col(order_col), F.col(email_col)
    votes = order_votes(df, order_col, email_col) if votes is None else votes
    key = F.when(order.isNotNull() & email.isNull(), F.concat(F.lit("o"), order)).otherwise(F.col(row_col).cast("string"))
    joined = df.withColumn("_key", key).join(votes, F.col("_key") == F.col("_vote_key"), "left")
    return joined.withColumns({
        out: F.coalesce(email, F.col("_vote_email")), flag: F.col("_vote_email").isNotNull(),
    }).drop("_key", "_vote_key", "_vote_email")
