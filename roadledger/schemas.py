"""Schemas and keys of the crash tables.

All columns are nullable and no key is guaranteed to be unique, because offices submit duplicate
and amended records.
"""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
INSTANT = TimestampType()

UNIT_KEY = ["crash_id", "unit_nbr"]
PERSON_KEY = ["crash_id", "unit_nbr", "prsn_nbr"]
FILE_KEY = ["table_name", "file_id"]

FACTOR_COLUMNS = ["contrib_factr_1_id", "contrib_factr_2_id", "contrib_factr_p1_id"]
DAMAGE_COLUMNS = ["veh_dmag_scl_1_id", "veh_dmag_scl_2_id"]


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RECORD_SCHEMAS = {
    "units": struct(
        crash_id=BIGINT,
        unit_nbr=INT,
        veh_body_styl_id=TEXT,
        veh_make_id=TEXT,
        veh_hnr_fl=TEXT,
        veh_lic_state_id=TEXT,
        veh_color_id=TEXT,
        tot_injry_cnt=INT,
        death_cnt=INT,
        contrib_factr_1_id=TEXT,
        contrib_factr_2_id=TEXT,
        contrib_factr_p1_id=TEXT,
        veh_dmag_scl_1_id=TEXT,
        veh_dmag_scl_2_id=TEXT,
        fin_resp_type_id=TEXT,
        vin=TEXT,
        veh_mod_year=TEXT,
        crash_ts=INSTANT,
        received_ts=INSTANT,
    ),
    "primary_person": struct(
        crash_id=BIGINT,
        unit_nbr=INT,
        prsn_nbr=INT,
        prsn_type_id=TEXT,
        prsn_gndr_id=TEXT,
        prsn_injry_sev_id=TEXT,
        prsn_airbag_id=TEXT,
        prsn_ethnicity_id=TEXT,
        drvr_lic_type_id=TEXT,
        drvr_lic_state_id=TEXT,
        drvr_zip=TEXT,
        prsn_age=TEXT,
        prsn_rest_id=TEXT,
        received_ts=INSTANT,
    ),
    "charges": struct(
        crash_id=BIGINT,
        unit_nbr=INT,
        prsn_nbr=INT,
        charge=TEXT,
        citation_nbr=TEXT,
        received_ts=INSTANT,
    ),
    "damages": struct(crash_id=BIGINT, damaged_property=TEXT),
    "endorsements": struct(crash_id=BIGINT, unit_nbr=INT, drvr_lic_endors_id=TEXT),
    "restrictions": struct(crash_id=BIGINT, unit_nbr=INT, drvr_lic_restric_id=TEXT),
}
RECORD_TABLES = tuple(RECORD_SCHEMAS)

# `csv_lines` holds delivered CSV files unparsed, one row per line; line 1 is a file's header.
SCHEMAS = {
    **RECORD_SCHEMAS,
    "csv_lines": struct(
        file_id=BIGINT, line_nbr=BIGINT, table_name=TEXT, line_text=TEXT
    ),
}


def get_required_fields(table: str) -> list[StructField]:
    """Return the fields that a delivered file must contain: all except the timestamps."""
    return [field for field in RECORD_SCHEMAS[table] if field.dataType != INSTANT]


def text_columns(table: str) -> list[str]:
    """Return the names of a record table's string columns."""
    return [field.name for field in RECORD_SCHEMAS[table] if field.dataType == TEXT]
