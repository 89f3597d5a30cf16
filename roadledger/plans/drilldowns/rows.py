"""Row-level inputs to each standard analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from roadledger import labels
from roadledger.functions import predicates as P
from roadledger.functions.scalars import casualties, damage_level, lenient_int_cast
from roadledger.schemas import DAMAGE_COLUMNS, FACTOR_COLUMNS, PERSON_KEY, UNIT_KEY
from roadledger.sources.tables import TableSource, read_table

_PERSONAL_COLUMNS = ["prsn_gndr_id", "prsn_ethnicity_id", "prsn_age", "drvr_zip"]


def killed_people(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return person rows recorded as killed, as used in analyses 1 and 3."""
    people = read_table(spark, source, "primary_person").filter(P.is_killed())
    return people.select(*PERSON_KEY, "prsn_type_id", "prsn_gndr_id", "prsn_airbag_id")


def non_female_people(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return person rows with a non-null gender other than female, as used in analysis 5."""
    people = read_table(spark, source, "primary_person")
    return people.filter(col("prsn_gndr_id") != labels.FEMALE).select(
        *PERSON_KEY, "prsn_gndr_id", "drvr_lic_state_id"
    )


def licensed_people(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return person rows with a valid licence type, as used in analyses 4 and 10."""
    people = read_table(spark, source, "primary_person").filter(P.is_licensed())
    return people.select(*PERSON_KEY, "drvr_lic_type_id")


def units_of_known_make(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return vehicle rows whose make is not null or a placeholder, as used in analyses 3 and 6."""
    units = read_table(spark, source, "units").filter(P.has_known_make())
    return units.select(*UNIT_KEY, "veh_make_id")


def speeding_charges(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the charges that analysis 10 classifies as speeding."""
    charges = read_table(spark, source, "charges").filter(P.is_speeding_charge())
    return charges.select(*PERSON_KEY, "charge")


def alcohol_units(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return vehicle rows with alcohol as any contributing factor, as used in analysis 8."""
    units = read_table(spark, source, "units").filter(P.involves_alcohol())
    return units.select(*UNIT_KEY, *FACTOR_COLUMNS)


def people_without_zip(
    spark: SparkSession, source: TableSource, missing: bool = True
) -> DataFrame:
    """Return person rows that analysis 8 drops for a null ZIP, or the rest if `missing=False`."""
    zip_code = col("drvr_zip")
    people = read_table(spark, source, "primary_person")
    return people.filter(zip_code.isNull() if missing else zip_code.isNotNull()).select(
        *PERSON_KEY, "drvr_lic_state_id", "drvr_zip"
    )


def insured_severe_units(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return insured vehicle rows with severe damage on either scale, as used in analysis 9."""
    units = read_table(spark, source, "units").filter(
        P.is_insured() & P.is_severely_damaged()
    )
    return units.select(*UNIT_KEY, "fin_resp_type_id", *DAMAGE_COLUMNS)


def unit_damage_levels(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each vehicle row's two damage labels and the higher numeric damage level."""
    units = read_table(spark, source, "units").select(*UNIT_KEY, *DAMAGE_COLUMNS)
    return units.withColumn(
        "damage_level", greatest(*map(damage_level, DAMAGE_COLUMNS))
    )


def unit_casualties(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each vehicle row's casualties for analysis 6; null if either count is null."""
    return read_table(spark, source, "units").select(
        *UNIT_KEY,
        "veh_make_id",
        "tot_injry_cnt",
        "death_cnt",
        casualties().alias("casualties"),
    )


def unit_numeric_codes(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each vehicle row's plate state and colour, with analysis 10's integer casts."""
    return read_table(spark, source, "units").select(
        *UNIT_KEY,
        "veh_lic_state_id",
        lenient_int_cast(col("veh_lic_state_id")).alias("state_code"),
        "veh_color_id",
        lenient_int_cast(col("veh_color_id")).alias("color_code"),
    )


def people_without_demographics(spark: SparkSession, source: TableSource) -> DataFrame:
    """Drop gender, ethnicity, age, ZIP and arrival time from person rows, for wider sharing."""
    return read_table(spark, source, "primary_person").drop(
        *_PERSONAL_COLUMNS, "received_ts"
    )
