"""Queries for the dashboard panels: address search, top addresses, charts and zone statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    inline,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    when,
)

from spokeflow.functions.columns import floor_div
from spokeflow.functions.text import normalise_address, tokenise_for_search
from spokeflow.functions.times import HOUR
from spokeflow.maps.documents import filter_valid_positions
from spokeflow.operators.polygons import ZoneIndex
from spokeflow.operators.ranking import last_row_per_group, top_n_per_group
from spokeflow.sources.workspace import broadcast_if_small, materialize, text_row_weight
from spokeflow.telemetry.tracks import is_valid_battery


def search_addresses(
    documents: DataFrame, requests: DataFrame, max_hits: int = 10
) -> DataFrame:
    """For each request, return the latest documents whose address contains every search token, and the total hit count.

    Distinct addresses are joined to distinct queries, with each query's longest token as the join key,
    so common tokens such as "street" or "of" do not turn the join into a near-Cartesian product.
    """
    tokenised = requests.select(
        "request_id", tokenise_for_search("search_text").alias("words")
    ).filter(size("words") > 0)
    longest_token = array_max(
        transform("words", lambda token: struct(length(token), token.alias("word")))
    ).word
    queries = broadcast_if_small(
        tokenised.select("words").distinct().withColumn("word", longest_token),
        weight=text_row_weight(array_join("words", " ")),
    )
    address_docs = documents.filter("address IS NOT NULL").select(
        "address", "ingest_ts", "document_id", "bike_num"
    )
    matches = materialize(
        address_docs.groupBy("address")
        .count()
        .withColumn("address_words", tokenise_for_search("address"))
        .withColumn("word", explode("address_words"))
        .join(queries, "word")
        .filter(size(array_except("words", "address_words")) == 0)
        .select("address", "words", "count")
    )
    newest_first = [desc("ingest_ts"), desc("document_id")]
    candidates = top_n_per_group(
        address_docs, ["address"], newest_first, max_hits, "address_no"
    ).join(matches, "address")
    hit_counts = matches.groupBy("words").agg(F.sum("count").alias("total_hits"))
    return (
        top_n_per_group(candidates, ["words"], newest_first, max_hits, "hit_no")
        .join(hit_counts, "words")
        .join(tokenised, "words")
        .select("request_id", "hit_no", "document_id", "bike_num", "total_hits")
    )


def top_addresses(documents: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top addresses in each index, ranked by distinct bike count."""
    counts = (
        documents.select(
            "index_name", "bike_num", normalise_address("address").alias("address")
        )
        .filter(col("address") != "")
        .groupBy("index_name", "address")
        .agg(count_distinct("bike_num").alias("bikes"), count("*").alias("reports"))
    )
    top = top_n_per_group(
        counts,
        ["index_name"],
        [desc("bikes"), desc("reports"), "address"],
        limit,
        "place_no",
    )
    return top.select("index_name", "place_no", "address", "bikes", "reports")


def ingest_histogram(documents: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Count documents and bikes per ingest hour, including empty hours, with a trailing mean of the document count."""
    hourly_counts = documents.groupBy(
        floor_div(unix_micros("ingest_ts"), HOUR).alias("hour")
    ).agg(count("*").alias("documents"), count_distinct("bike_num").alias("bikes"))
    all_hours = hourly_counts.agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    ).select(posexplode(sequence("first", "last")).alias("hours_before", "hour"))
    # Explode each hour's count into the following hours to avoid an unpartitioned window.
    is_current_hour = col("ahead") == 0
    sums = (
        hourly_counts.withColumn(
            "ahead", explode(sequence(lit(0), lit(trailing_hours)))
        )
        .groupBy((col("hour") + col("ahead")).alias("hour"))
        .agg(
            F.sum(when(is_current_hour, col("documents"))).alias("documents"),
            F.sum(when(is_current_hour, col("bikes"))).alias("bikes"),
            F.sum(when(~is_current_hour, col("documents"))).alias("trailing"),
        )
    )
    return (
        all_hours.join(sums, "hour", "left")
        .fillna(0)
        .select(
            timestamp_micros(col("hour") * HOUR).alias("hour_ts"),
            "documents",
            "bikes",
            try_divide("trailing", least("hours_before", lit(trailing_hours))).alias(
                "mean_before"
            ),
        )
    )


def battery_distribution(documents: DataFrame) -> DataFrame:
    """Count bikes per index and 10% battery band, using each bike's latest valid reading."""
    valid_docs = documents.filter(col("bike_num").isNotNull() & is_valid_battery())
    latest = last_row_per_group(
        valid_docs,
        ["index_name", "bike_num"],
        ["ingest_ts", "document_id"],
        ["battery"],
    )
    level = least("battery", lit(99))
    bands = [
        struct(
            lit(band).alias("band"),
            count_if(level.between(band, band + 9)).alias("bikes"),
            (count_if(level <= band + 9) / count("*")).alias("share_up_to"),
        )
        for band in range(0, 100, 10)
    ]
    return (
        latest.groupBy("index_name")
        .agg(array(*bands).alias("bands"))
        .select("index_name", inline("bands"))
    )


def zone_counts(documents: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute report count, distinct bikes and mean battery per zone, including empty and invalid zones."""
    counts = (
        ZoneIndex(zones)
        .locate(filter_valid_positions(documents))
        .select(explode_outer("zone_ids").alias("zone_id"), "bike_num", "battery")
        .groupBy("zone_id")
        .agg(
            count("*").alias("reports"),
            count_distinct("bike_num").alias("bikes"),
            avg(when(is_valid_battery(), col("battery"))).alias("mean_battery"),
        )
    )
    return (
        zones.select("zone_id", "zone_kind")
        .join(counts, "zone_id", "left")
        .fillna(0, ["reports", "bikes"])
    )
