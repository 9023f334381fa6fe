"""Read and write header-keyed records as JSON Lines, preserving nulls and cell types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
    when,
)

from gageledger.functions.cells import json_string, json_token
from gageledger.schemas import INPUT_ORDER

# Matches one member of a flat JSON object and captures its value.
_JSON_MEMBER_PATTERN = r'"(?:[^"\\]++|\\.)*+":("(?:[^"\\]++|\\.)*+"|[^,{}]++)'


def write_records(records_df: DataFrame, folder: str) -> None:
    """Write `record_fields` rows to a new folder, as {"src_file": ..., "src_row": ..., "record": {...}}.

    The JSON is built from tokens because `to_json` would force all values to a single type.
    """
    members = transform(
        "fields",
        lambda f: concat(json_string(f["name"]), lit(":"), json_token(f["cell"])),
    )
    line = format_string(
        '{"src_file":%s,"src_row":%d,"record":{%s}}',
        json_string(col("src_file")),
        "src_row",
        array_join(members, ","),
    )
    records_df.select(line).write.text(folder)


def read_record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records back as one row per field, with its `json_type` and its `value` as written."""
    lines_df = spark.read.text(folder).select(
        from_json(
            "value", "src_file string, src_row long, record map<string, string>"
        ).alias("line"),
        regexp_extract_all("value", lit(_JSON_MEMBER_PATTERN)).alias("tokens"),
    )
    fields_df = lines_df.select(
        "line.src_file", "line.src_row", "tokens", posexplode("line.record")
    )
    token = get("tokens", col("pos") + len(INPUT_ORDER))
    json_type = (
        when(token.startswith('"'), "string")
        .when(token == "null", "null")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    value = when(json_type == "number", token).otherwise(col("value"))
    return fields_df.select(
        *INPUT_ORDER,
        col("key").alias("field"),
        json_type.alias("json_type"),
        value.alias("value")
    )
