"""The data model: sheet layout, text limits and the schema of every table."""

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
READING = DecimalType(10, 5)

CHECKPOINTS = ("A", "B", "C")
READING_NUMBERS = (1, 2, 3)
# Wide column name -> (checkpoint, reading number), from a1 to c3.
READINGS = {f"{c.lower()}{n}": (c, n) for c in CHECKPOINTS for n in READING_NUMBERS}
# Checkpoint -> the column that holds its nominal size.
NOMINALS = {c: f"checkpoint_{c.lower()}_value" for c in CHECKPOINTS}

MASTER = "sn_gage_used_to_cal"
ATTRIBUTES = (
    "gage_type",
    "manufacturer",
    "model_number",
    "graduation",
    "procedure",
    "procedure_number",
)
EVENT_FIELDS = (
    MASTER,
    "date_calibrated",
    "calibrated_by",
    *NOMINALS.values(),
    "status",
    "notes",
)
MEASUREMENT_KEY = ("calibration_id", "checkpoint", "reading_number")
TIMESTAMPS = ("created_at", "updated_at")
# Sheet rows are applied in this order, which determines precedence in an upsert.
INPUT_ORDER = ("src_file", "src_row")

# The columns of an entry sheet, from left to right.
SHEET_LAYOUT = (
    "gage_type",
    "sn_gage_used_to_cal",
    "graduation",
    "procedure",
    "procedure_number",
    "date_calibrated",
    "serial_number",
    "manufacturer",
    "model_number",
    "calibrated_by",
    "checkpoint_a_value",
    "a1",
    "a2",
    "a3",
    "checkpoint_b_value",
    "b1",
    "b2",
    "b3",
    "checkpoint_c_value",
    "c1",
    "c2",
    "c3",
    "status",
    "notes",
)

# Maximum length of each text column, in code points. Notes have no limit.
TEXT_LIMITS = {
    "serial_number": 50,
    "gage_type": 100,
    "manufacturer": 100,
    "model_number": 100,
    "graduation": 20,
    "procedure": 50,
    "procedure_name": 50,
    "procedure_number": 50,
    "sn_gage_used_to_cal": 50,
    "calibrated_by": 50,
    "checkpoint_a_value": 20,
    "checkpoint_b_value": 20,
    "checkpoint_c_value": 20,
    "status": 20,
    "checkpoint": 1,
}

# Default calibration status for each input source.
SHEET_STATUS = "READY"
PAYLOAD_STATUS = "PASSED"

# Number of days a calibration remains valid.
INTERVAL_DAYS = 365

SNAPSHOT_COLUMNS = (
    "serial_number",
    *("procedure_name" if name == "procedure" else name for name in ATTRIBUTES),
    *EVENT_FIELDS,
)
SUMMARY_COLUMNS = (
    "serial_number",
    *ATTRIBUTES,
    MASTER,
    "date_calibrated",
    "calibrated_by",
    "status",
    "notes",
    *SHEET_LAYOUT[
        SHEET_LAYOUT.index("checkpoint_a_value") : SHEET_LAYOUT.index("status")
    ],
)


def struct_of(**field_types: DataType) -> StructType:
    """Build a struct of nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _stored(names: Iterable[str]) -> dict[str, DataType]:
    """Map cleaned sheet columns to their storage types."""
    type_overrides = {"date_calibrated": DATE, **dict.fromkeys(READINGS, READING)}
    return {name: type_overrides.get(name, TEXT) for name in names}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, schema and constraints.

    The `lineage` columns identify the source of each row; they are stored with it but read only on request.
    Streaming jobs partition the table by `partition_key`, if set.
    """

    name: str
    schema: StructType
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lineage: StructType = field(default_factory=StructType)
    partition_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def data_columns(self) -> list[str]:
        """The columns that come from the input, excluding the id and load timestamps."""
        return [name for name in self.columns if name not in ("id", *TIMESTAMPS)]

    @property
    def schema_with_lineage(self) -> StructType:
        return StructType(self.schema.fields + self.lineage.fields)


CELL = struct_of(kind=TEXT, text=TEXT)
_POSITION_FIELDS = {"src_file": TEXT, "src_row": LONG}
_MEASUREMENT_KEY_FIELDS = {
    "calibration_id": LONG,
    "checkpoint": TEXT,
    "reading_number": INT,
}

# Raw input.
SHEET_ROWS = Table(
    "sheet_rows",
    struct_of(
        **_POSITION_FIELDS,
        received_at=TIMESTAMP,
        **dict.fromkeys(SHEET_LAYOUT, TEXT),
        serial_kind=TEXT,
        date_kind=TEXT,
    ),
)
WORKBOOKS = Table(
    "workbooks", struct_of(src_file=TEXT, received_at=TIMESTAMP, content=BinaryType())
)
HEADED_ROWS = Table("headed_rows", struct_of(**_POSITION_FIELDS, cells=ArrayType(CELL)))
PAYLOADS = Table("payloads", struct_of(seq=LONG, received_at=TIMESTAMP, body=TEXT))
TRIAL_RECORDS = Table(
    "trial_records",
    struct_of(
        record_id=LONG,
        serial_number=TEXT,
        trial_fields=ArrayType(struct_of(name=TEXT, text=TEXT)),
    ),
)
MEASUREMENT_EDITS = Table(
    "measurement_edits",
    struct_of(
        edit_id=LONG, received_at=TIMESTAMP, **_MEASUREMENT_KEY_FIELDS, value=TEXT
    ),
)
DELETE_REQUESTS = Table(
    "delete_requests",
    struct_of(
        request_id=LONG, received_at=TIMESTAMP, gage_id=LONG, calibration_id=LONG
    ),
)

# The normalized tables, the flat snapshot with one row per serial number, and the materialized summary.
GAGES = Table(
    "gages",
    struct_of(id=LONG, serial_number=TEXT, **_stored(ATTRIBUTES), created_at=TIMESTAMP),
    unique=("serial_number",),
    required=("serial_number",),
    lineage=struct_of(**_POSITION_FIELDS, seq=LONG, event_number=INT),
    partition_key="serial_number",
)
CALIBRATIONS = Table(
    "calibrations",
    struct_of(id=LONG, gage_id=LONG, **_stored(EVENT_FIELDS), created_at=TIMESTAMP),
    required=("date_calibrated",),
    lineage=struct_of(**_POSITION_FIELDS, seq=LONG, event_number=INT, repeats=LONG),
    partition_key="id",
)
MEASUREMENTS = Table(
    "calibration_measurements",
    struct_of(id=LONG, **_MEASUREMENT_KEY_FIELDS, value=READING),
    unique=MEASUREMENT_KEY,
    required=("checkpoint", "reading_number"),
    lineage=struct_of(edit_id=LONG),
    partition_key="calibration_id",
)
SNAPSHOT = Table(
    "gage_snapshot",
    struct_of(id=LONG, **_stored(SNAPSHOT_COLUMNS), updated_at=TIMESTAMP),
    unique=("serial_number",),
    required=("serial_number",),
    lineage=struct_of(**_POSITION_FIELDS),
    partition_key="serial_number",
)
SUMMARY = Table(
    "calibration_summary",
    struct_of(calibration_id=LONG, gage_id=LONG, **_stored(SUMMARY_COLUMNS)),
)

NORMALIZED_TABLES = (GAGES, CALIBRATIONS, MEASUREMENTS)
STORED_TABLES = (*NORMALIZED_TABLES, SNAPSHOT)
# The normalized tables as previously published to a database.
PUBLISHED_TABLES = (
    Table("published_gages", GAGES.schema),
    Table("published_calibrations", CALIBRATIONS.schema),
    Table("published_measurements", MEASUREMENTS.schema),
)
INPUT_TABLES = (
    SHEET_ROWS,
    WORKBOOKS,
    HEADED_ROWS,
    PAYLOADS,
    TRIAL_RECORDS,
    MEASUREMENT_EDITS,
    DELETE_REQUESTS,
    *PUBLISHED_TABLES,
)
# Child table -> (foreign key column, parent table).
FOREIGN_KEYS = {
    CALIBRATIONS.name: ("gage_id", GAGES),
    MEASUREMENTS.name: ("calibration_id", CALIBRATIONS),
}


def _log_table(
    name: str, partition_key: str | None = None, /, **field_types: DataType
) -> Table:
    """Define an append-only table whose lineage is the store version that added each row."""
    return Table(
        name,
        struct_of(**field_types),
        lineage=struct_of(version=LONG),
        partition_key=partition_key,
    )


# Ingestion logs. A null reason means that the record was accepted.
REJECTED_ROWS = _log_table(
    "rejected_rows",
    **_POSITION_FIELDS,
    serial_number=TEXT,
    raw_date=TEXT,
    reason=TEXT,
    errors=TEXT,
)
FILE_LOG = _log_table("file_log", folder=TEXT, src_file=TEXT, state=TEXT, detail=TEXT)
BATCH_LOG = _log_table("batch_log", src_file=TEXT, records=LONG, reason=TEXT)
PAYLOAD_LOG = _log_table(
    "payload_log", "seq", seq=LONG, serial_number=TEXT, reason=TEXT, rejected_body=TEXT
)
EDIT_LOG = _log_table(
    "edit_log",
    "edit_id",
    edit_id=LONG,
    **_MEASUREMENT_KEY_FIELDS,
    raw_value=TEXT,
    value=READING,
    reason=TEXT,
)

# Audit logs of changes to stored rows.
APPLIED_EDITS = _log_table(
    "applied_edits",
    edit_id=LONG,
    **_MEASUREMENT_KEY_FIELDS,
    value=READING,
    old_value=READING,
    action=TEXT,
)
DELETED_ROWS = _log_table("deleted_rows", table_name=TEXT, id=LONG, requested=BOOLEAN)
REMOVED_COPIES = _log_table(
    "removed_copies",
    calibration_id=LONG,
    kept_id=LONG,
    gage_id=LONG,
    measurements_removed=LONG,
)
MERGED_GAGES = _log_table(
    "merged_gages",
    gage_id=LONG,
    serial_number=TEXT,
    match_key=TEXT,
    survivor_id=LONG,
    survivor_serial=TEXT,
    calibrations_moved=LONG,
)
SUMMARY_CHANGES = _log_table(
    "summary_changes",
    calibration_id=LONG,
    serial_number=TEXT,
    action=TEXT,
    **_stored(READINGS),
)
# Logs that track loads into the normalized tables or reference their ids.
NORMALIZED_LOGS = (
    REJECTED_ROWS,
    PAYLOAD_LOG,
    EDIT_LOG,
    APPLIED_EDITS,
    DELETED_ROWS,
    REMOVED_COPIES,
    MERGED_GAGES,
    SUMMARY_CHANGES,
)

# Tables maintained by the streaming monitors.
DAILY_COUNTS = Table(
    "daily_counts",
    struct_of(
        received_day=DATE,
        total_rows=LONG,
        skipped=LONG,
        accepted=LONG,
        rejected=LONG,
        reject_rate=DoubleType(),
    ),
)
OPEN_RUNS = Table(
    "open_runs",
    struct_of(
        serial_number=TEXT, date_calibrated=DATE, **_POSITION_FIELDS, failed=BOOLEAN
    ),
    partition_key="serial_number",
)
OPEN_FAILURES = Table(
    "open_failures",
    struct_of(serial_number=TEXT, failures=LONG, failed_since=DATE, last_failed=DATE),
    partition_key="serial_number",
)
MASTER_ALERTS = Table(
    "master_alerts",
    struct_of(
        **_POSITION_FIELDS,
        serial_number=TEXT,
        date_calibrated=DATE,
        master_serial=TEXT,
        master_date=DATE,
        alert=TEXT,
    ),
)

TABLES = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
