"""Store maintenance jobs. Each job that changes rows logs them in its own audit table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    regexp_replace,
    zeroifnull,
)

from gageledger.functions.text import ascii_upper, fingerprint, set_fingerprint
from gageledger.operators.checks import (
    count_rows,
    flag_matching_keys,
    find_duplicate_keys,
)
from gageledger.operators.merge import gage_ids
from gageledger.operators.ordered import first_per_key, number_rows
from gageledger.operators.skew import skew_join
from gageledger.runtime import estimated_bytes, materialize
from gageledger.schemas import (
    CALIBRATIONS,
    DELETED_ROWS,
    EVENT_FIELDS,
    GAGES,
    MEASUREMENT_KEY,
    MEASUREMENTS,
    MERGED_GAGES,
    REMOVED_COPIES,
    SNAPSHOT,
    TABLES,
    Table,
)
from gageledger.store import Counts, Load

FILE_SIZE_SETTING = "spark.gageledger.targetFileBytes"
_DEFAULT_FILE_BYTES = 256 * 2**20


def cascade_delete(load: Load, requests: DataFrame) -> Counts:
    """Delete the requested gages and calibrations together with every row that depends on them."""

    def get_requested_ids(column: str) -> DataFrame:
        return requests.selectExpr(f"{column} AS id").distinct()

    def delete_rows(table: Table, rows_to_delete: DataFrame) -> DataFrame:
        ids = load.append(
            DELETED_ROWS, rows_to_delete.withColumn("table_name", lit(table.name))
        ).select("id")
        counts[table.name] = ids.count()
        if counts[table.name]:
            load.replace(
                table, load.read(table, lineage=True).join(ids, "id", "left_anti")
            )
        return ids

    counts = {}
    requested_gages = load.read(GAGES).join(
        get_requested_ids("gage_id"), "id", "left_semi"
    )
    deleted_gage_ids = delete_rows(
        GAGES, requested_gages.withColumn("requested", lit(True))
    )

    flagged = flag_matching_keys(
        load.read(CALIBRATIONS),
        deleted_gage_ids.toDF("gage_id"),
        "orphaned",
        spread_by=["id"],
    )
    flagged = flagged.join(
        get_requested_ids("calibration_id").withColumn("named", lit(True)), "id", "left"
    )
    deleted_calibration_ids = delete_rows(
        CALIBRATIONS,
        flagged.filter("named OR orphaned").withColumn("requested", isnotnull("named")),
    )

    parent_ids = deleted_calibration_ids.toDF("calibration_id")
    orphaned = skew_join(
        load.read(MEASUREMENTS),
        parent_ids,
        ["calibration_id"],
        "left_semi",
        spread_by=["id"],
    )
    delete_rows(MEASUREMENTS, orphaned.withColumn("requested", lit(False)))
    return counts


def remove_doubled_history(load: Load) -> Counts:
    """Deduplicate calibrations by gage, event fields and readings, keeping the first one loaded.

    Readings are compared only for calibrations that already match on gage and event fields.
    """
    calibrations = load.read(CALIBRATIONS, lineage=True)
    measurements = load.read(MEASUREMENTS, lineage=True)
    events = materialize(
        calibrations.filter("gage_id IS NOT NULL").select(
            col("id").alias("calibration_id"),
            "gage_id",
            fingerprint("gage_id", *EVENT_FIELDS).alias("event"),
        )
    )
    candidates = materialize(
        skew_join(
            events,
            find_duplicate_keys(events, ["event"]),
            ["event"],
            spread_by=["calibration_id"],
        )
    )
    reading_hashes = (
        skew_join(
            measurements,
            candidates.select("calibration_id"),
            ["calibration_id"],
            "left_semi",
            spread_by=["id"],
        )
        .groupBy(*MEASUREMENT_KEY, "value")
        .count()
        .groupBy("calibration_id")
        .agg(
            set_fingerprint("checkpoint", "reading_number", "value").alias("readings"),
            F.sum("count").alias("size"),
        )
    )
    content_hashes = materialize(
        candidates.join(reading_hashes, "calibration_id", "left").withColumn(
            "content", fingerprint("event", "readings")
        )
    )
    originals = content_hashes.groupBy("content").agg(
        F.min("calibration_id").alias("kept_id")
    )
    duplicates = skew_join(
        content_hashes, originals, ["content"], spread_by=["calibration_id"]
    ).filter("calibration_id != kept_id")
    logged = load.append(
        REMOVED_COPIES,
        duplicates.withColumn("measurements_removed", zeroifnull("size")),
    )

    duplicate_ids = logged.select("calibration_id")
    if removed_count := duplicate_ids.count():
        load.replace(
            CALIBRATIONS, calibrations.join(duplicate_ids.toDF("id"), "id", "left_anti")
        )
        load.replace(
            MEASUREMENTS,
            skew_join(
                measurements,
                duplicate_ids,
                ["calibration_id"],
                "left_anti",
                spread_by=["id"],
            ),
        )
    return {"removed": removed_count}


def merge_serial_variants(load: Load) -> Counts:
    """Merge gages whose serial numbers differ only in ASCII case, punctuation or spacing into the oldest gage."""
    gages = load.read(GAGES, lineage=True)
    calibrations = load.read(CALIBRATIONS, lineage=True)
    match_key = ascii_upper(regexp_replace("serial_number", r"[^\p{L}\p{Nd}]+", ""))
    keyed_gages = gages.select(
        col("id").alias("gage_id"), "serial_number", match_key.alias("match_key")
    )
    survivors = (
        first_per_key(keyed_gages, ["match_key"], ["gage_id"], spellings=count("*"))
        .filter("spellings > 1 AND match_key != ''")
        .selectExpr(
            "match_key", "gage_id AS survivor_id", "serial_number AS survivor_serial"
        )
    )
    variants = skew_join(
        keyed_gages, survivors, ["match_key"], spread_by=["gage_id"]
    ).filter("gage_id != survivor_id")
    variants_with_counts = variants.join(
        calibrations.groupBy("gage_id").count(), "gage_id", "left"
    )
    logged = load.append(
        MERGED_GAGES,
        variants_with_counts.withColumn("calibrations_moved", zeroifnull("count")),
    )

    id_mapping = logged.select("gage_id", "survivor_id")
    if merged_count := id_mapping.count():
        load.replace(
            GAGES, gages.join(id_mapping.selectExpr("gage_id AS id"), "id", "left_anti")
        )
        remapped = skew_join(
            calibrations, id_mapping, ["gage_id"], "left", spread_by=["id"]
        )
        load.replace(
            CALIBRATIONS,
            remapped.withColumn("gage_id", coalesce("survivor_id", "gage_id")),
        )
    return {"merged": merged_count}


def migrate_snapshot(load: Load) -> Counts:
    """Insert gages and calibration dates that exist only in the snapshot into the normalized tables."""
    existing_dates = (
        load.read(CALIBRATIONS)
        .selectExpr("gage_id", "date_calibrated", "true AS known_day")
        .distinct()
    )
    snapshot = load.read(SNAPSHOT).withColumnRenamed("procedure_name", "procedure")
    joined = snapshot.join(gage_ids(load.read(GAGES)), "serial_number", "left")
    flagged = skew_join(
        joined, existing_dates, ["gage_id", "date_calibrated"], "left", spread_by=["id"]
    ).selectExpr(
        "*",
        "gage_id IS NULL AS new_gage",
        "date_calibrated IS NOT NULL AND known_day IS NULL AS new_day",
    )
    new_rows, id_count = number_rows(flagged.filter("new_gage OR new_day"))

    gage_id = coalesce("gage_id", col("position") + load.reserve_ids(GAGES, id_count))
    calibration_id = col("position") + load.reserve_ids(CALIBRATIONS, id_count)
    load.append(GAGES, new_rows.filter("new_gage").withColumn("id", gage_id))
    load.append(
        CALIBRATIONS,
        new_rows.filter("new_day").withColumns(
            {"id": calibration_id, "gage_id": gage_id}
        ),
    )
    return count_rows(
        new_rows, gages_added=col("new_gage"), calibrations_added=col("new_day")
    )


def compact(load: Load) -> Counts:
    """Compact each table whose rows would fit in fewer files, leaving the data unchanged.

    `spark.gageledger.targetFileBytes` sets the target file size. No shuffle is required.
    """
    target_bytes = int(load.spark.conf.get(FILE_SIZE_SETTING, str(_DEFAULT_FILE_BYTES)))
    rewritten_count = 0
    for table in [TABLES[name] for name in load.tables]:
        df = load.read(table, lineage=True)
        target_file_count = max(1, math.ceil(estimated_bytes(df) / target_bytes))
        if target_file_count < len(df.inputFiles()):
            load.replace(table, df.coalesce(target_file_count))
            rewritten_count += 1
    return {"tables": rewritten_count}
